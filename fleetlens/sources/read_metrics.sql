-- GPU utilization and temperature of one service over the last 6 hours.
SELECT record_id, time, service_name, name, gauge.value AS value
FROM otel_metrics
WHERE name IN ('DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_GPU_TEMP')
  AND time >= TIMESTAMPTZ '$as_of' - INTERVAL 6 HOUR AND time <= TIMESTAMPTZ '$as_of'
  AND service_name = 'gpu-fleet'
