-- Per GPU and minute, NVLink throughput in MB/s from the cumulative counter over the last 6 hours.
WITH src AS (
  SELECT time,
         CASE WHEN gauge IS NOT NULL THEN gauge.value ELSE sum.value END AS v,
         CASE WHEN gauge IS NOT NULL THEN gauge.attributes ELSE sum.attributes END AS attrs
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL'
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 6 HOUR AND time <= TIMESTAMPTZ '$as_of'
), lab AS (
  SELECT time, v,
         json_extract_string(CASE WHEN json_valid(attrs) THEN attrs END, '$.Hostname') AS host,
         json_extract_string(CASE WHEN json_valid(attrs) THEN attrs END, '$.uuid') AS gpu_uuid
  FROM src
), per_minute AS (
  SELECT gpu_uuid, date_trunc('minute', time) AS minute, max(host) AS host, max(v) AS counter_mb, max(time) AS read_at
  FROM lab WHERE gpu_uuid IS NOT NULL AND NOT coalesce(isnan(v), false) GROUP BY 1, 2
), w AS (
  SELECT *, lag(counter_mb) OVER (PARTITION BY gpu_uuid ORDER BY minute) AS prev,
            lag(read_at) OVER (PARTITION BY gpu_uuid ORDER BY minute) AS prev_at
  FROM per_minute
)
SELECT gpu_uuid, host, minute, counter_mb,
       CASE WHEN counter_mb >= prev AND epoch_us(read_at) > epoch_us(prev_at)
            THEN (counter_mb - prev) / ((epoch_us(read_at) - epoch_us(prev_at)) / 1000000.0) END AS mb_per_second
FROM w
WHERE prev_at IS NOT NULL
