-- GPUs whose exact p95 utilization over the last hour is below 10.
WITH src AS (
  SELECT gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_GPU_UTIL'
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 1 HOUR AND time <= TIMESTAMPTZ '$as_of'
), agg AS (
  SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
         json_extract_string(a, '$.cloud_region') AS region,
         json_extract_string(a, '$.Hostname') AS host,
         json_extract_string(a, '$.uuid') AS gpu_uuid,
         quantile_cont(v, 0.95) AS util_p95,
         avg(v) AS util_avg,
         count(*) AS samples
  FROM src
  GROUP BY 1, 2, 3, 4
)
SELECT * FROM agg
WHERE util_p95 < 10
ORDER BY util_avg, gpu_uuid NULLS FIRST
