-- Sum points of every parsable OTLP request, with temporality and monotonicity.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests WHERE json_valid(payload)
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), p AS (
  SELECT request_id, m, unnest(json_extract(m, '$.sum.dataPoints[*]')) AS p
  FROM m WHERE json_extract(m, '$.sum') IS NOT NULL
)
SELECT request_id,
       json_extract_string(m, '$.name') AS name,
       TRY_CAST(json_extract_string(p, '$.startTimeUnixNano') AS BIGINT) AS start_time_unix_nano,
       TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
       coalesce(TRY_CAST(json_extract_string(p, '$.asDouble') AS DOUBLE),
                CAST(TRY_CAST(json_extract_string(p, '$.asInt') AS BIGINT) AS DOUBLE)) AS value,
       CASE json_extract_string(m, '$.sum.aggregationTemporality')
            WHEN '1' THEN 'DELTA' WHEN 'AGGREGATION_TEMPORALITY_DELTA' THEN 'DELTA'
            WHEN '2' THEN 'CUMULATIVE' WHEN 'AGGREGATION_TEMPORALITY_CUMULATIVE' THEN 'CUMULATIVE'
            ELSE 'UNSPECIFIED' END AS aggregation_temporality,
       coalesce(CAST(json_extract(m, '$.sum.isMonotonic') AS BOOLEAN), false) AS is_monotonic,
       (SELECT coalesce(json_extract_string(a, '$.value.stringValue'),
                        CAST(TRY_CAST(json_extract_string(a, '$.value.intValue') AS BIGINT) AS VARCHAR),
                        json_extract_string(a, '$.value.intValue'),
                        CASE WHEN json_extract_string(a, '$.value.boolValue') IS NOT NULL
                             THEN lower(json_extract_string(a, '$.value.boolValue')) END)
        FROM (SELECT unnest(json_extract(p, '$.attributes[*]')) AS a)
        WHERE json_extract_string(a, '$.key') = 'uuid' LIMIT 1) AS gpu_uuid
FROM p
