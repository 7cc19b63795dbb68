-- Rows landed and distinct metric names per minute over the last 15 minutes.
SELECT date_trunc('minute', time) AS minute,
       count(*) AS rows_ingested,
       count(DISTINCT name) AS distinct_metrics
FROM otel_metrics
WHERE date >= CAST(TIMESTAMPTZ '$as_of' AT TIME ZONE 'UTC' AS DATE) - 1
  AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 15 MINUTE
  AND time <= TIMESTAMPTZ '$as_of'
GROUP BY 1
ORDER BY minute DESC
