-- Gauge points of every parsable OTLP request, with GPU labels as text.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests WHERE json_valid(payload)
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), p AS (
  SELECT request_id, m, unnest(json_extract(m, '$.gauge.dataPoints[*]')) AS p
  FROM m WHERE json_extract(m, '$.gauge') IS NOT NULL
), labelled AS (
  SELECT request_id, m, p,
         list_filter(json_extract(p, '$.attributes[*]'), lambda a: json_extract_string(a, '$.key') = 'uuid')[1] AS a_uuid,
         list_filter(json_extract(p, '$.attributes[*]'), lambda a: json_extract_string(a, '$.key') = 'gpu')[1] AS a_gpu,
         list_filter(json_extract(p, '$.attributes[*]'), lambda a: json_extract_string(a, '$.key') = 'Hostname')[1] AS a_host
  FROM p
)
SELECT request_id,
       json_extract_string(m, '$.name') AS name,
       TRY_CAST(json_extract_string(p, '$.timeUnixNano') AS BIGINT) AS time_unix_nano,
       coalesce(TRY_CAST(json_extract_string(p, '$.asDouble') AS DOUBLE),
                CAST(TRY_CAST(json_extract_string(p, '$.asInt') AS BIGINT) AS DOUBLE)) AS value,
       coalesce(TRY_CAST(json_extract_string(p, '$.flags') AS INTEGER), 0) AS flags,
       coalesce(json_extract_string(a_uuid, '$.value.stringValue'),
                CAST(TRY_CAST(json_extract_string(a_uuid, '$.value.intValue') AS BIGINT) AS VARCHAR)) AS gpu_uuid,
       coalesce(json_extract_string(a_gpu, '$.value.stringValue'),
                CAST(TRY_CAST(json_extract_string(a_gpu, '$.value.intValue') AS BIGINT) AS VARCHAR)) AS gpu_idx,
       coalesce(json_extract_string(a_host, '$.value.stringValue'),
                CAST(TRY_CAST(json_extract_string(a_host, '$.value.intValue') AS BIGINT) AS VARCHAR)) AS host,
       CAST(coalesce(json_array_length(json_extract(p, '$.exemplars')), 0) AS INTEGER) AS exemplar_count
FROM labelled
