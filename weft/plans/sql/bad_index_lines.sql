WITH p AS (
  SELECT entry_id, line, strpos(line, chr(9)) AS t FROM index_lines
), q AS (
  SELECT entry_id, substr(line, 1, t - 1) AS term,
         CASE WHEN substr(line, t + 1, 1) = chr(9) THEN substr(line, t + 2) ELSE substr(line, t + 1) END AS rest
  FROM p WHERE t > 0
), s AS (
  SELECT entry_id, term, TRY_CAST(substr(rest, 1, strpos(rest, ',') - 1) AS DOUBLE) AS stored_mean,
         substr(rest, strpos(rest, ',') + 1) AS ptext
  FROM q WHERE strpos(rest, ',') > 0
), pieces AS (
  SELECT entry_id, term, stored_mean, unnest(string_split(ptext, ';')) AS piece FROM s WHERE ptext <> ''
), parsed AS (
  SELECT *, strpos(piece, ':') > 0 AS has_colon,
         regexp_extract(piece, '(?s)^(.*):([^:]*)$', 1) AS doc,
         regexp_extract(piece, '(?s)^(.*):([^:]*)$', 2) AS n_text
  FROM pieces
), bad AS (
  SELECT DISTINCT entry_id FROM parsed
  WHERE NOT has_colon OR doc = '' OR NOT regexp_full_match(n_text, '[0-9]+')
        OR TRY_CAST(n_text AS BIGINT) IS NULL OR TRY_CAST(n_text AS BIGINT) <= 0
), merged AS (
  SELECT entry_id, term, stored_mean, doc, CAST(sum(CAST(n_text AS BIGINT)) AS BIGINT) AS tf
  FROM parsed WHERE entry_id NOT IN (SELECT entry_id FROM bad)
  GROUP BY entry_id, term, stored_mean, doc
), entries AS (
  SELECT entry_id, term, stored_mean, CAST(sum(tf) AS BIGINT) AS total_tf, CAST(count(*) AS BIGINT) AS doc_freq,
         CAST(sum(tf) AS DOUBLE) / count(*) AS avg_tf, list({'doc': doc, 'tf': tf} ORDER BY doc) AS postings
  FROM merged GROUP BY entry_id, term, stored_mean
)
SELECT entry_id, line FROM index_lines WHERE entry_id NOT IN (SELECT entry_id FROM entries)
