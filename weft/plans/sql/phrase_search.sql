WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, regexp_replace(file_name, '(?i)\.txt\.segmented$', '') AS doc,
         regexp_extract_all(text, '[^ \t\n\r\f]+') AS t
  FROM doc_lines JOIN doc_files USING (file_id)
), starts AS (
  SELECT doc, t, unnest(range(1, len(t) + 1)) AS i FROM lines
), phrases(phrase) AS (
  VALUES ('， 的'), ('， ，'), ('， 。 的')
)
SELECT phrase, doc, count(*) AS freq
FROM starts JOIN phrases ON t[i:i + len(string_split(phrase, ' ')) - 1] = string_split(phrase, ' ')
GROUP BY phrase, doc
