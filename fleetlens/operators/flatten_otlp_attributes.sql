-- Every resource and data-point attribute of every parsable OTLP request as a typed key-value row.
WITH req AS (
  SELECT request_id, payload FROM otlp_requests
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), rm AS (
  SELECT request_id, unnest(json_extract(payload, '$.resourceMetrics[*]')) AS rm FROM req
), res_attrs AS (
  SELECT request_id, 'resource' AS level, CAST(NULL AS VARCHAR) AS metric_name,
         unnest(json_extract(rm, '$.resource.attributes[*]')) AS a
  FROM rm
), sm AS (
  SELECT request_id, unnest(json_extract(rm, '$.scopeMetrics[*]')) AS sm FROM rm
), m AS (
  SELECT request_id, unnest(json_extract(sm, '$.metrics[*]')) AS m FROM sm
), p AS (
  SELECT request_id, m,
         unnest(list_concat(json_extract(m, '$.gauge.dataPoints[*]'), json_extract(m, '$.sum.dataPoints[*]'),
                            json_extract(m, '$.histogram.dataPoints[*]'),
                            json_extract(m, '$.exponentialHistogram.dataPoints[*]'),
                            json_extract(m, '$.summary.dataPoints[*]'))) AS p
  FROM m
), point_attrs AS (
  SELECT request_id, 'point' AS level, json_extract_string(m, '$.name') AS metric_name,
         unnest(json_extract(p, '$.attributes[*]')) AS a
  FROM p
), attrs AS (
  SELECT * FROM res_attrs UNION ALL SELECT * FROM point_attrs
)
SELECT request_id, level, metric_name,
       json_extract_string(a, '$.key') AS key,
       CASE WHEN json_extract_string(a, '$.value.stringValue') IS NOT NULL THEN 'string'
            WHEN json_extract_string(a, '$.value.intValue') IS NOT NULL THEN 'int'
            WHEN json_extract_string(a, '$.value.doubleValue') IS NOT NULL THEN 'double'
            WHEN json_extract_string(a, '$.value.boolValue') IS NOT NULL THEN 'bool'
            WHEN json_extract_string(a, '$.value.arrayValue') IS NOT NULL THEN 'array'
            WHEN json_extract_string(a, '$.value.kvlistValue') IS NOT NULL THEN 'kvlist'
            WHEN json_extract_string(a, '$.value.bytesValue') IS NOT NULL THEN 'bytes' END AS value_type,
       coalesce(json_extract_string(a, '$.value.stringValue'),
                CAST(TRY_CAST(json_extract_string(a, '$.value.intValue') AS BIGINT) AS VARCHAR),
                json_extract_string(a, '$.value.intValue'),
                lower(json_extract_string(a, '$.value.boolValue'))) AS value_text,
       TRY_CAST(json_extract_string(a, '$.value.doubleValue') AS DOUBLE) AS value_double,
       CAST(CASE WHEN coalesce(json_extract_string(a, '$.value.arrayValue'),
                               json_extract_string(a, '$.value.kvlistValue')) IS NOT NULL
                 THEN coalesce(json_array_length(json_extract(coalesce(json_extract(a, '$.value.arrayValue'),
                                                                        json_extract(a, '$.value.kvlistValue')),
                                                               '$.values')), 0) END AS INTEGER) AS element_count
FROM attrs
