-- One row per distinct record_id: what an insert-only merge on record_id stores, however often it runs.
SELECT DISTINCT ON (record_id) record_id, time, name, service_name, gauge.value AS value
FROM otel_metrics
