WITH names AS (
  SELECT DISTINCT 'vertex' AS kind, unnest(string_split(rtrim(line, ' '), ' ')) AS name, '[,\t\n\r]' AS bad
  FROM edge_lines WHERE regexp_full_match(rtrim(line, ' '), '[^ ]+ [^ ]+')
  UNION ALL
  SELECT DISTINCT 'document', regexp_replace(file_name, '(?i)\.txt\.segmented$', ''), '[;\n\r]|^$' FROM doc_files
  UNION ALL
  SELECT DISTINCT 'item', name, '[,\n\r]' FROM (SELECT unnest(string_split(line, ' ')) AS name FROM txn_lines) WHERE name <> ''
)
SELECT kind, count(name) AS names, count(*) FILTER (regexp_matches(name, bad)) AS unfit,
       min(name) FILTER (regexp_matches(name, bad)) AS first_unfit
FROM (VALUES ('vertex'), ('document'), ('item')) kinds(kind) LEFT JOIN names USING (kind) GROUP BY kind
