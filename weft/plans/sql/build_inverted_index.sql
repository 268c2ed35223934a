WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, file_id, line_no, text, ingest_ts FROM doc_lines
), corpus AS (
  SELECT l.line_id, l.file_id, regexp_replace(f.file_name, '(?i)\.txt\.segmented$', '') AS doc,
         l.line_no, l.text, l.ingest_ts
  FROM lines l JOIN doc_files f USING (file_id)
), tokens AS (
  SELECT doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM corpus
), tf AS (
  SELECT term, doc, CAST(count(*) AS BIGINT) AS tf FROM tokens GROUP BY term, doc
), stats AS (
  SELECT term, CAST(sum(tf) AS BIGINT) AS total_tf, CAST(count(*) AS BIGINT) AS doc_freq,
         CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf
  FROM tf GROUP BY term
)
SELECT term, CAST(sum(tf) AS BIGINT) AS total_tf, CAST(count(*) AS BIGINT) AS doc_freq,
       CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf,
       list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings
FROM tf GROUP BY term
