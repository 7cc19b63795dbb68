-- Summary points of every parsable OTLP request, quantiles in the sent order.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests WHERE json_valid(payload)
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), p AS (
  SELECT request_id, m, unnest(json_extract(m, '$.summary.dataPoints[*]')) AS p
  FROM m WHERE json_extract(m, '$.summary') IS NOT NULL
)
SELECT request_id,
       json_extract_string(m, '$.name') AS name,
       TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
       TRY_CAST(json_extract_string(p, '$.count') AS BIGINT) AS count,
       TRY_CAST(json_extract_string(p, '$.sum') AS DOUBLE) AS sum,
       coalesce(list_transform(json_extract(p, '$.quantileValues[*]'),
                               lambda q: {'quantile': TRY_CAST(json_extract_string(q, '$.quantile') AS DOUBLE),
                                          'value': TRY_CAST(json_extract_string(q, '$.value') AS DOUBLE)}),
                []) AS quantile_values
FROM p
