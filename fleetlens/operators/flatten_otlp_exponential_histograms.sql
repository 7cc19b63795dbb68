-- Exponential histogram points of every parsable OTLP request.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests WHERE json_valid(payload)
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), p AS (
  SELECT request_id, m, unnest(json_extract(m, '$.exponentialHistogram.dataPoints[*]')) AS p
  FROM m WHERE json_extract(m, '$.exponentialHistogram') IS NOT NULL
)
SELECT request_id,
       json_extract_string(m, '$.name') AS name,
       TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
       TRY_CAST(json_extract_string(p, '$.count') AS BIGINT) AS count,
       TRY_CAST(json_extract_string(p, '$.sum') AS DOUBLE) AS sum,
       TRY_CAST(json_extract_string(p, '$.scale') AS INTEGER) AS scale,
       TRY_CAST(json_extract_string(p, '$.zeroCount') AS BIGINT) AS zero_count,
       coalesce(TRY_CAST(json_extract_string(p, '$.zeroThreshold') AS DOUBLE), 0.0) AS zero_threshold,
       coalesce(TRY_CAST(json_extract_string(p, '$.positive.offset') AS INTEGER), 0) AS positive_offset,
       coalesce(list_transform(json_extract_string(p, '$.positive.bucketCounts[*]'), lambda x: TRY_CAST(x AS BIGINT)),
                []::BIGINT[]) AS positive_bucket_counts,
       coalesce(TRY_CAST(json_extract_string(p, '$.negative.offset') AS INTEGER), 0) AS negative_offset,
       coalesce(list_transform(json_extract_string(p, '$.negative.bucketCounts[*]'), lambda x: TRY_CAST(x AS BIGINT)),
                []::BIGINT[]) AS negative_bucket_counts,
       TRY_CAST(json_extract_string(p, '$.min') AS DOUBLE) AS min,
       TRY_CAST(json_extract_string(p, '$.max') AS DOUBLE) AS max,
       CASE json_extract_string(m, '$.exponentialHistogram.aggregationTemporality')
            WHEN '1' THEN 'DELTA' WHEN 'AGGREGATION_TEMPORALITY_DELTA' THEN 'DELTA'
            WHEN '2' THEN 'CUMULATIVE' WHEN 'AGGREGATION_TEMPORALITY_CUMULATIVE' THEN 'CUMULATIVE'
            ELSE 'UNSPECIFIED' END AS aggregation_temporality
FROM p
