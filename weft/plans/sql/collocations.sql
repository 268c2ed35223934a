WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t
  FROM doc_lines JOIN doc_files USING (file_id)
), pairs AS (
  SELECT unnest(t[:-2]) AS first, unnest(t[2:]) AS second FROM lines WHERE len(t) > 1
), counts AS (
  SELECT first, second, count(*) AS freq FROM pairs GROUP BY first, second
), totals AS (
  SELECT *, sum(freq) OVER () AS p, sum(freq) OVER (PARTITION BY first) AS f, sum(freq) OVER (PARTITION BY second) AS s
  FROM counts
)
SELECT first, second, freq, CAST(freq * p AS DOUBLE) / CAST(f * s AS DOUBLE) AS lift
FROM totals WHERE freq >= 5 AND freq * p > f * s
