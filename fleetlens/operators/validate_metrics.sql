-- The first validation rule each landed point breaks, NULL when valid.
WITH src AS (
  SELECT record_id, name, time, metric_type,
         CAST(gauge IS NOT NULL AS INT) + CAST(sum IS NOT NULL AS INT) + CAST(histogram IS NOT NULL AS INT)
           + CAST(exponential_histogram IS NOT NULL AS INT) + CAST(summary IS NOT NULL AS INT) AS n,
         CASE WHEN gauge IS NOT NULL THEN 'gauge' WHEN sum IS NOT NULL THEN 'sum'
              WHEN histogram IS NOT NULL THEN 'histogram'
              WHEN exponential_histogram IS NOT NULL THEN 'exponential_histogram'
              WHEN summary IS NOT NULL THEN 'summary' END AS kind
  FROM otel_metrics
)
SELECT record_id, name, metric_type,
       CASE WHEN name IS NULL THEN 'missing_name'
            WHEN time IS NULL THEN 'missing_time'
            WHEN n = 0 THEN 'no_point'
            WHEN n > 1 THEN 'several_points'
            WHEN metric_type IS NULL OR metric_type <> kind THEN 'type_mismatch' END AS reject_reason
FROM src
