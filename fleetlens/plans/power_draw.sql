-- Sum of every power sample / 1000 per cloud and minute, last 6 hours.
WITH src AS (
  SELECT time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_POWER_USAGE'
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 6 HOUR AND time <= TIMESTAMPTZ '$as_of'
)
SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
       date_trunc('minute', time) AS minute,
       sum(v) / 1000.0 AS kilowatts
FROM src
GROUP BY 1, 2
ORDER BY minute DESC, cloud NULLS FIRST
