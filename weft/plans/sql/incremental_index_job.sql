WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, CAST(date_trunc('month', ingest_ts) AS DATE) AS month, text,
         regexp_replace(file_name, '(?i)\.txt\.segmented$', '') AS doc
  FROM doc_lines JOIN doc_files USING (file_id)
), tf AS (
  SELECT DISTINCT month, term, doc FROM (SELECT month, doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM lines)
), seen AS (
  SELECT *, min(month) OVER (PARTITION BY term, doc) AS posted, min(month) OVER (PARTITION BY term) AS first FROM tf
), per AS (
  SELECT month, count(DISTINCT term) FILTER (first = month) AS new_terms, count(*) FILTER (posted = month) AS new_postings,
         count(*) FILTER (posted < month) AS grown_postings
  FROM seen GROUP BY month
)
SELECT month, l.lines, coalesce(new_terms, 0) AS new_terms, coalesce(new_postings, 0) AS new_postings,
       coalesce(grown_postings, 0) AS grown_postings, CAST(sum(new_terms) OVER w AS BIGINT) AS terms,
       CAST(sum(new_postings) OVER w AS BIGINT) AS postings
FROM (SELECT month, count(*) AS lines FROM lines GROUP BY month) l LEFT JOIN per USING (month)
WINDOW w AS (ORDER BY month)
