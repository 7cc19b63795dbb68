-- Mean draw per GPU and minute, summed per cloud and minute, in kilowatts, last 6 hours.
WITH src AS (
  SELECT time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_POWER_USAGE'
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 6 HOUR AND time <= TIMESTAMPTZ '$as_of'
), per_gpu AS (
  SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
         date_trunc('minute', time) AS minute,
         json_extract_string(a, '$.uuid') AS gpu_uuid,
         avg(v) AS w
  FROM src
  GROUP BY 1, 2, 3
)
SELECT cloud, minute, sum(w) / 1000.0 AS kilowatts
FROM per_gpu
GROUP BY 1, 2
ORDER BY minute DESC, cloud NULLS FIRST
