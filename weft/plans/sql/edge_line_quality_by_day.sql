WITH checked AS (
  SELECT CAST(ingest_ts AS DATE) AS day, ingest_ts, edge_id, rtrim(line, ' ') AS s,
         coalesce(regexp_full_match(rtrim(line, ' '), '[^ ]+ [^ ]+'), false) AS valid
  FROM edge_lines WHERE ingest_ts IS NOT NULL
), ids AS (
  SELECT *, CASE WHEN valid THEN split_part(s, ' ', 1) END AS src, CASE WHEN valid THEN split_part(s, ' ', 2) END AS dst
  FROM checked
), ranked AS (
  SELECT day, src, first_value(src) OVER w AS first_src, row_number() OVER w AS rn
  FROM ids WHERE valid AND src <> dst
  WINDOW w AS (PARTITION BY least(src, dst), greatest(src, dst) ORDER BY ingest_ts, edge_id)
), rep AS (
  SELECT day, count(*) AS repeats, count(*) FILTER (WHERE src <> first_src) AS reversed FROM ranked WHERE rn > 1 GROUP BY day
), base AS (
  SELECT day, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE NOT valid) AS malformed,
         count(*) FILTER (WHERE src = dst) AS loops
  FROM ids GROUP BY day
)
SELECT day, lines, valid, malformed, loops, coalesce(repeats, 0) AS repeats, coalesce(reversed, 0) AS reversed
FROM base LEFT JOIN rep USING (day)
