-- Exact utilization percentiles per cloud, region and hour, over the whole stream.
WITH src AS (
  SELECT time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_GPU_UTIL' AND time IS NOT NULL
)
SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       date_trunc('hour', time) AS hour,
       quantile_cont(v, 0.50) AS util_p50_pct,
       quantile_cont(v, 0.95) AS util_p95_pct,
       quantile_cont(v, 0.99) AS util_p99_pct,
       count(*) AS samples
FROM src GROUP BY 1, 2, 3
