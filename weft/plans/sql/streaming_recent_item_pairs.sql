WITH b AS (
  SELECT txn_id, txn_ts, list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> '')) AS items
  FROM (SELECT DISTINCT ON (txn_id) * FROM txn_lines)
), w AS (
  SELECT * FROM b WHERE txn_ts > (SELECT max(txn_ts) FROM b) - INTERVAL 720 HOURS
), i AS (
  SELECT txn_id, unnest(items) AS item FROM w
)
SELECT x.item AS item_a, y.item AS item_b, count(*) AS freq, count(*) / (SELECT count(*) FROM w) AS support
FROM i x JOIN i y ON x.txn_id = y.txn_id AND x.item < y.item
GROUP BY x.item, y.item HAVING count(*) * 100 >= (SELECT count(*) FROM w)
