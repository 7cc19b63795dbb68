-- Rows and distinct metric names per minute over the whole stream.
SELECT date_trunc('minute', time) AS minute, count(*) AS rows_ingested, count(DISTINCT name) AS distinct_metrics
FROM otel_metrics
WHERE time IS NOT NULL
GROUP BY 1
