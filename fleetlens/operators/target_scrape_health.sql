-- Per scrape target: scrapes, failed scrapes, sample lines, malformed lines and the last scrape.
WITH per_scrape AS (
  SELECT target, scrape_time,
         CAST(body IS NULL OR body = '' AS BIGINT) AS failed,
         list_filter(string_split(body, chr(10)),
                     lambda l: NOT regexp_matches(l, '^[ \t\r]*$') AND NOT starts_with(l, '#')) AS content
  FROM scrapes
), classified AS (
  SELECT target, scrape_time, failed,
         coalesce(len(list_filter(content, lambda l: regexp_matches(l,
           '^[A-Za-z_:][A-Za-z0-9_:]*(\{[ \t]*([A-Za-z_][A-Za-z0-9_]*[ \t]*=[ \t]*"[^"\\]*(\\.[^"\\]*)*"([ \t]*,[ \t]*[A-Za-z_][A-Za-z0-9_]*[ \t]*=[ \t]*"[^"\\]*(\\.[^"\\]*)*")*[ \t]*,?)?[ \t]*\})?[ \t]+([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]Inf)([ \t]+-?[0-9]+)?[ \t]*$'
         ))), 0) AS samples,
         coalesce(len(content), 0) AS lines
  FROM per_scrape
), seen AS (
  SELECT target, count(*) AS scrapes, sum(failed) AS failed, sum(samples) AS samples,
         sum(lines - samples) AS malformed, max(scrape_time) AS last_scrape
  FROM classified GROUP BY target
), configured AS (
  SELECT DISTINCT target FROM scrape_targets
)
SELECT coalesce(s.target, c.target) AS target,
       c.target IS NOT NULL AS configured,
       coalesce(s.scrapes, 0) AS scrapes,
       CAST(coalesce(s.failed, 0) AS BIGINT) AS failed,
       CAST(coalesce(s.samples, 0) AS BIGINT) AS samples,
       CAST(coalesce(s.malformed, 0) AS BIGINT) AS malformed,
       s.last_scrape
FROM seen s FULL OUTER JOIN configured c ON s.target = c.target
