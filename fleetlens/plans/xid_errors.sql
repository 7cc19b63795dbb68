-- Highest XID code and distinct GPUs reporting one, per cloud and region, last 24 hours.
WITH src AS (
  SELECT gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE name = 'DCGM_FI_DEV_XID_ERRORS'
    AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 24 HOUR AND time <= TIMESTAMPTZ '$as_of'
    AND gauge.value > 0
)
SELECT json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.cloud_region') AS region,
       max(v) AS max_xid_seen,
       count(DISTINCT json_extract_string(a, '$.uuid')) AS gpus_affected
FROM src
GROUP BY 1, 2
ORDER BY gpus_affected DESC, max_xid_seen DESC, cloud NULLS FIRST, region NULLS FIRST
