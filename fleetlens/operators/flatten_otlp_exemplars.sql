-- Exemplars of the points of every parsable OTLP request, one row each.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests WHERE json_valid(payload)
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), kinds AS (
  SELECT request_id, m,
         CASE WHEN json_extract(m, '$.gauge') IS NOT NULL THEN 'gauge'
              WHEN json_extract(m, '$.sum') IS NOT NULL THEN 'sum'
              WHEN json_extract(m, '$.histogram') IS NOT NULL THEN 'histogram'
              WHEN json_extract(m, '$.exponentialHistogram') IS NOT NULL THEN 'exponential_histogram'
              WHEN json_extract(m, '$.summary') IS NOT NULL THEN 'summary' END AS metric_type
  FROM m
), p AS (
  SELECT request_id, m, metric_type,
         unnest(CASE metric_type
                  WHEN 'gauge' THEN json_extract(m, '$.gauge.dataPoints[*]')
                  WHEN 'sum' THEN json_extract(m, '$.sum.dataPoints[*]')
                  WHEN 'histogram' THEN json_extract(m, '$.histogram.dataPoints[*]')
                  WHEN 'exponential_histogram' THEN json_extract(m, '$.exponentialHistogram.dataPoints[*]')
                  ELSE json_extract(m, '$.summary.dataPoints[*]') END) AS p
  FROM kinds WHERE metric_type IS NOT NULL
), e AS (
  SELECT request_id, m, metric_type, p, unnest(json_extract(p, '$.exemplars[*]')) AS e FROM p
)
SELECT request_id,
       json_extract_string(m, '$.name') AS name,
       metric_type,
       TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS point_time_unix_nano,
       TRY_CAST(json_extract_string(e, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
       coalesce(TRY_CAST(json_extract_string(e, '$.asDouble') AS DOUBLE),
                CAST(TRY_CAST(json_extract_string(e, '$.asInt') AS BIGINT) AS DOUBLE)) AS value,
       json_extract_string(e, '$.spanId') AS span_id,
       json_extract_string(e, '$.traceId') AS trace_id,
       CAST(coalesce(json_array_length(json_extract(e, '$.filteredAttributes')), 0) AS INTEGER) AS filtered_attribute_count
FROM e
