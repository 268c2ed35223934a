WITH b AS (
  SELECT txn_id, store_id, txn_ts, line,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM b
)
SELECT n AS baskets FROM n
