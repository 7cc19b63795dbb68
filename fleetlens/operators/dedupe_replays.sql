-- One row per distinct record_id; copies share every value.
SELECT DISTINCT ON (record_id) record_id, time, name, service_name, metric_type, gauge.value AS value
FROM otel_metrics
