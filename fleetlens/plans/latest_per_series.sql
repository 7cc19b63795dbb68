-- Each GPU's newest value of every exporter metric at the report moment.
WITH src AS (
  SELECT name, time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE time <= TIMESTAMPTZ '$as_of' AND starts_with(name, 'DCGM_') AND gauge IS NOT NULL
), lab AS (
  SELECT name, time, v,
         json_extract_string(a, '$.Hostname') AS host,
         json_extract_string(a, '$.uuid') AS gpu_uuid
  FROM src
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY gpu_uuid, name
           ORDER BY time DESC, v DESC NULLS LAST, host DESC NULLS LAST) AS rn
  FROM lab
)
SELECT gpu_uuid, name, host, v AS value, time FROM ranked WHERE rn = 1
