-- Rows per date after appending every landed point to an empty table.
SELECT date, count(*) AS rows FROM otel_metrics GROUP BY date
