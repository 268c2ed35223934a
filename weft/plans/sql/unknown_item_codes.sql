WITH b AS (
  SELECT txn_id, store_id, txn_ts, line,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM b
)
, counts AS (
  SELECT item, CAST(count(*) AS BIGINT) AS baskets FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
)
SELECT c.item, c.baskets,
       (SELECT min(k.item_code) FROM item_catalog k WHERE lower(k.item_code) = lower(c.item)) AS catalog_code
FROM counts c WHERE c.item NOT IN (SELECT item_code FROM item_catalog)
