-- The 20 newest points dated the report day, with fleet labels.
WITH src AS (
  SELECT time, service_name, name, gauge.value AS value,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE date = CAST(TIMESTAMPTZ '$as_of' AT TIME ZONE 'UTC' AS DATE)
    AND time <= TIMESTAMPTZ '$as_of'
)
SELECT time, service_name, name, value,
       json_extract_string(a, '$.Hostname') AS host,
       json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       json_extract_string(a, '$.gpu') AS gpu_idx
FROM src
ORDER BY time DESC, name NULLS FIRST, host NULLS FIRST, gpu_idx NULLS FIRST
LIMIT 20
