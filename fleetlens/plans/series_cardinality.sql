-- Per metric name: distinct GPU series, points, first and last time.
WITH src AS (
  SELECT name, time,
         CASE WHEN gauge IS NOT NULL THEN gauge.attributes
              WHEN sum IS NOT NULL THEN sum.attributes
              WHEN histogram IS NOT NULL THEN histogram.attributes
              WHEN exponential_histogram IS NOT NULL THEN exponential_histogram.attributes
              WHEN summary IS NOT NULL THEN summary.attributes END AS attrs
  FROM otel_metrics
  WHERE name IS NOT NULL
)
SELECT name,
       count(DISTINCT json_extract_string(CASE WHEN json_valid(attrs) THEN attrs END, '$.uuid')) AS series,
       count(*) AS points,
       min(time) AS first_seen,
       max(time) AS last_seen
FROM src
GROUP BY name
