-- Every (cloud, region, host, GPU, model) seen, with first and last sighting.
WITH src AS (
  SELECT name, time,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE time IS NOT NULL AND starts_with(name, 'DCGM_')
)
SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       json_extract_string(a, '$.Hostname') AS host,
       json_extract_string(a, '$.uuid') AS gpu_uuid,
       json_extract_string(a, '$.modelName') AS model,
       min(time) AS first_seen,
       max(time) AS last_seen,
       count(*) AS points,
       count(DISTINCT name) AS metrics
FROM src
GROUP BY 1, 2, 3, 4, 5
