-- Every data point of every parsable OTLP request with metric, resource and scope fields;
-- a payload that is not a JSON object gives one reject row.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, rm, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, rm, sm, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), kinds AS (
  SELECT *,
         CASE WHEN json_extract(m, '$.gauge') IS NOT NULL THEN 'gauge'
              WHEN json_extract(m, '$.sum') IS NOT NULL THEN 'sum'
              WHEN json_extract(m, '$.histogram') IS NOT NULL THEN 'histogram'
              WHEN json_extract(m, '$.exponentialHistogram') IS NOT NULL THEN 'exponential_histogram'
              WHEN json_extract(m, '$.summary') IS NOT NULL THEN 'summary' END AS metric_type
  FROM m
), p AS (
  SELECT *,
         unnest(CASE metric_type
                  WHEN 'gauge' THEN json_extract(m, '$.gauge.dataPoints[*]')
                  WHEN 'sum' THEN json_extract(m, '$.sum.dataPoints[*]')
                  WHEN 'histogram' THEN json_extract(m, '$.histogram.dataPoints[*]')
                  WHEN 'exponential_histogram' THEN json_extract(m, '$.exponentialHistogram.dataPoints[*]')
                  ELSE json_extract(m, '$.summary.dataPoints[*]') END) AS p
  FROM kinds WHERE metric_type IS NOT NULL
), points AS (
  SELECT request_id,
         json_extract_string(m, '$.name') AS name,
         json_extract_string(m, '$.description') AS description,
         json_extract_string(m, '$.unit') AS unit,
         metric_type,
         TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
         TRY_CAST(json_extract_string(p, '$.startTimeUnixNano') AS BIGINT) AS start_time_unix_nano,
         list_filter(json_extract(rm, '$.resource.attributes[*]'),
                     lambda a: json_extract_string(a, '$.key') = 'service.name')[1] AS svc,
         json_extract_string(sm, '$.scope.name') AS scope_name,
         json_extract_string(sm, '$.scope.version') AS scope_version,
         CAST(coalesce(json_array_length(json_extract(p, '$.attributes')), 0) AS INTEGER) AS attribute_count
  FROM p
)
SELECT request_id, name, description, unit, metric_type, time_unix_nano, start_time_unix_nano,
       coalesce(json_extract_string(svc, '$.value.stringValue'),
                CAST(TRY_CAST(json_extract_string(svc, '$.value.intValue') AS BIGINT) AS VARCHAR),
                lower(json_extract_string(svc, '$.value.boolValue'))) AS resource_service,
       scope_name, scope_version, attribute_count, CAST(NULL AS VARCHAR) AS reject_reason
FROM points
UNION ALL
SELECT request_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'malformed_payload'
FROM otlp_requests
WHERE NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false)
