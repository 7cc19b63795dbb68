-- Points delivered and rejected, by reason, when every landed scrape is ingested.
WITH bodies AS (
  SELECT body,
         regexp_extract_all(body, '(?m)^# TYPE ([A-Za-z_:][A-Za-z0-9_:]*)[ \t]+([^ \t\n]+)[ \t]*$', 1) AS type_names,
         regexp_extract_all(body, '(?m)^# TYPE ([A-Za-z_:][A-Za-z0-9_:]*)[ \t]+([^ \t\n]+)[ \t]*$', 2) AS type_values
  FROM scrapes
  WHERE body IS NOT NULL
), lines AS (
  SELECT type_names, type_values, unnest(string_split(body, chr(10))) AS line FROM bodies
), content AS (
  SELECT type_names, type_values, line,
         regexp_matches(line,
           '^[A-Za-z_:][A-Za-z0-9_:]*(\{[ \t]*([A-Za-z_][A-Za-z0-9_]*[ \t]*=[ \t]*"[^"\\]*(\\.[^"\\]*)*"([ \t]*,[ \t]*[A-Za-z_][A-Za-z0-9_]*[ \t]*=[ \t]*"[^"\\]*(\\.[^"\\]*)*")*[ \t]*,?)?[ \t]*\})?[ \t]+([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]Inf)([ \t]+-?[0-9]+)?[ \t]*$'
         ) AS is_sample,
         regexp_extract(line, '^([A-Za-z_:][A-Za-z0-9_:]*)', 1) AS name
  FROM lines
  WHERE NOT regexp_matches(line, '^[ \t\r]*$') AND NOT starts_with(line, '#')
), kept AS (
  SELECT *, CASE WHEN list_position(type_names, name) > 0
                 THEN type_values[list_position(type_names, name)] END AS type
  FROM content
  WHERE NOT is_sample OR regexp_full_match(name, 'DCGM_.*')
)
SELECT CASE WHEN NOT is_sample THEN 'malformed_line'
            WHEN type IS NULL OR type IN ('gauge', 'untyped', 'counter') THEN 'delivered'
            ELSE 'unsupported_type' END AS outcome,
       count(*) AS points
FROM kept
GROUP BY 1
