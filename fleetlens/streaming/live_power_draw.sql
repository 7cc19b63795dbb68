-- Sum of every power sample / 1000 per cloud and minute over the whole stream.
SELECT json_extract_string(CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END, '$.cloud_provider') AS cloud,
       date_trunc('minute', time) AS minute,
       sum(gauge.value) / 1000.0 AS kilowatts
FROM otel_metrics
WHERE name = 'DCGM_FI_DEV_POWER_USAGE' AND time IS NOT NULL
GROUP BY 1, 2
