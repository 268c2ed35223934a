WITH RECURSIVE b AS (
  SELECT txn_id, store_id AS store_id,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT store_id, CAST(count(*) AS BIGINT) AS n,
         greatest(CAST(ceil(count(*) * 0.05) AS BIGINT), 30) AS min_count
  FROM b GROUP BY store_id
), o1 AS (
  SELECT txn_id, store_id, unnest(items) AS item FROM b
), f1 AS (
  SELECT o1.store_id, item FROM o1 JOIN n USING (store_id)
  GROUP BY o1.store_id, item, n.min_count HAVING count(*) >= n.min_count
), occ(k, store_id, txn_id, itemset) AS (
  SELECT 1, o1.store_id, txn_id, [item] FROM o1 SEMI JOIN f1 USING (store_id, item)
  UNION ALL
  SELECT k, store_id, txn_id, itemset FROM (
    SELECT o.k + 1 AS k, o.store_id, o.txn_id, list_append(o.itemset, x.item) AS itemset,
           count(*) OVER (PARTITION BY o.store_id, list_append(o.itemset, x.item)) AS c
    FROM occ o JOIN o1 x ON x.txn_id = o.txn_id AND x.item > o.itemset[-1]
  ) q JOIN n USING (store_id) WHERE c >= n.min_count
)
SELECT store_id, itemset, CAST(count(*) AS BIGINT) AS freq, count(*) / any_value(n.n) AS support
FROM occ JOIN n USING (store_id) GROUP BY store_id, itemset
