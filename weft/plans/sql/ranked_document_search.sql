WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, regexp_replace(file_name, '(?i)\.txt\.segmented$', '') AS doc,
         coalesce(regexp_extract_all(text, '[^ \t\n\r\f]+'), []) AS t
  FROM doc_lines JOIN doc_files USING (file_id)
), lengths AS (
  SELECT doc, sum(len(t)) AS l FROM lines GROUP BY doc
), hits AS (
  SELECT doc, term, count(*) AS tf FROM (SELECT doc, unnest(t) AS term FROM lines)
  WHERE term IN ('的', 'c#', '1024') GROUP BY doc, term
), weights AS (
  SELECT term, ln(1 + ((SELECT count(*) FROM lengths) - count(*) + 0.5) / (count(*) + 0.5)) AS w FROM hits GROUP BY term
), scores AS (
  SELECT doc, sum(w * 2.2 * tf / (tf + 0.3 + 0.9 * l / (SELECT avg(l) FROM lengths))) AS score
  FROM hits JOIN weights USING (term) JOIN lengths USING (doc) GROUP BY doc
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, doc) AS INTEGER) AS rank, doc, score FROM scores
)
SELECT rank, doc, score FROM ranked WHERE rank <= 10
