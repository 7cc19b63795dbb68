-- Every point with its fleet labels as plain columns.
WITH src AS (
  SELECT record_id, time, name, gauge.value AS value,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
)
SELECT record_id, time, name, value,
       json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       json_extract_string(a, '$.Hostname') AS host,
       json_extract_string(a, '$.gpu') AS gpu_idx,
       json_extract_string(a, '$.uuid') AS gpu_uuid
FROM src
