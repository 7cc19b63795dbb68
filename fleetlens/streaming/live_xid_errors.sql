-- Highest XID code and distinct affected GPUs per cloud, region and UTC day, over the whole stream.
WITH src AS (
  SELECT time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_XID_ERRORS' AND time IS NOT NULL AND gauge.value > 0
)
SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
       max(v) AS max_xid_seen,
       count(DISTINCT json_extract_string(a, '$.uuid')) AS gpus_affected
FROM src GROUP BY 1, 2, 3
