-- GPUs seen in the last day whose newest exporter point is more than 5 minutes old.
WITH src AS (
  SELECT name, time, CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE starts_with(name, 'DCGM_')
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 24 HOUR AND time <= TIMESTAMPTZ '$as_of'
), lab AS (
  SELECT name, time,
         json_extract_string(a, '$.Hostname') AS host,
         json_extract_string(a, '$.cloud_provider') AS cloud,
         json_extract_string(a, '$.cloud_region') AS region,
         json_extract_string(a, '$.uuid') AS gpu_uuid
  FROM src
), per_gpu AS (
  SELECT gpu_uuid, max(host) AS host, max(cloud) AS cloud, max(region) AS region,
         max({'t': time, 'n': name}) AS last
  FROM lab WHERE gpu_uuid IS NOT NULL GROUP BY gpu_uuid
)
SELECT gpu_uuid, host, cloud, region, last.t AS last_seen, last.n AS last_metric,
       (epoch_us(TIMESTAMPTZ '$as_of') - epoch_us(last.t)) / 1000000.0 AS age_seconds
FROM per_gpu
WHERE last.t < TIMESTAMPTZ '$as_of' - INTERVAL 5 MINUTE
ORDER BY age_seconds DESC, gpu_uuid
