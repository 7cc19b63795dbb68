-- Per GPU and minute, the largest value of each exporter metric side by side.
WITH src AS (
  SELECT name, time, gauge.value AS v,
         CASE WHEN json_valid(gauge.attributes) THEN gauge.attributes END AS a
  FROM otel_metrics
  WHERE time IS NOT NULL AND name IN (
    'DCGM_FI_DEV_GPU_UTIL', 'DCGM_FI_DEV_MEM_COPY_UTIL', 'DCGM_FI_DEV_GPU_TEMP',
    'DCGM_FI_DEV_POWER_USAGE', 'DCGM_FI_DEV_FB_USED', 'DCGM_FI_DEV_FB_FREE',
    'DCGM_FI_DEV_SM_CLOCK', 'DCGM_FI_DEV_MEM_CLOCK', 'DCGM_FI_DEV_XID_ERRORS',
    'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL', 'DCGM_FI_PROF_GR_ENGINE_ACTIVE')
)
SELECT date_trunc('minute', time) AS minute,
       json_extract_string(a, '$.Hostname') AS host,
       json_extract_string(a, '$.cloud_provider') AS cloud,
       json_extract_string(a, '$.uuid') AS gpu_uuid,
       max(CASE WHEN name = 'DCGM_FI_DEV_GPU_UTIL' THEN v END) AS util,
       max(CASE WHEN name = 'DCGM_FI_DEV_MEM_COPY_UTIL' THEN v END) AS mem_copy_util,
       max(CASE WHEN name = 'DCGM_FI_DEV_GPU_TEMP' THEN v END) AS temp_c,
       max(CASE WHEN name = 'DCGM_FI_DEV_POWER_USAGE' THEN v END) AS power_w,
       max(CASE WHEN name = 'DCGM_FI_DEV_FB_USED' THEN v END) AS fb_used_mib,
       max(CASE WHEN name = 'DCGM_FI_DEV_FB_FREE' THEN v END) AS fb_free_mib,
       max(CASE WHEN name = 'DCGM_FI_DEV_SM_CLOCK' THEN v END) AS sm_clock_mhz,
       max(CASE WHEN name = 'DCGM_FI_DEV_MEM_CLOCK' THEN v END) AS mem_clock_mhz,
       max(CASE WHEN name = 'DCGM_FI_DEV_XID_ERRORS' THEN v END) AS xid,
       max(CASE WHEN name = 'DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL' THEN v END) AS nvlink_total,
       max(CASE WHEN name = 'DCGM_FI_PROF_GR_ENGINE_ACTIVE' THEN v END) AS gr_engine_active
FROM src
GROUP BY 1, 2, 3, 4
