WITH b AS (
  SELECT txn_id, store_id, txn_ts, line,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM b
)
, o AS (SELECT txn_id, unnest(items) AS item FROM b)
SELECT x.item AS item_a, y.item AS item_b, CAST(count(*) AS BIGINT) AS freq, count(*) / (SELECT n FROM n) AS support
FROM o x JOIN o y ON x.txn_id = y.txn_id AND x.item < y.item GROUP BY 1, 2
