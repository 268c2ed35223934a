WITH RECURSIVE b AS (
  SELECT txn_id, CAST(date_trunc('month', txn_ts AT TIME ZONE 'UTC') AS DATE) AS month,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT month, CAST(count(*) AS BIGINT) AS n,
         greatest(CAST(ceil(count(*) * 0.02) AS BIGINT), 0) AS min_count
  FROM b GROUP BY month
), o1 AS (
  SELECT txn_id, month, unnest(items) AS item FROM b
), f1 AS (
  SELECT o1.month, item FROM o1 JOIN n USING (month)
  GROUP BY o1.month, item, n.min_count HAVING count(*) >= n.min_count
), occ(k, month, txn_id, itemset) AS (
  SELECT 1, o1.month, txn_id, [item] FROM o1 SEMI JOIN f1 USING (month, item)
  UNION ALL
  SELECT k, month, txn_id, itemset FROM (
    SELECT o.k + 1 AS k, o.month, o.txn_id, list_append(o.itemset, x.item) AS itemset,
           count(*) OVER (PARTITION BY o.month, list_append(o.itemset, x.item)) AS c
    FROM occ o JOIN o1 x ON x.txn_id = o.txn_id AND x.item > o.itemset[-1]
  ) q JOIN n USING (month) WHERE c >= n.min_count
)
SELECT month, itemset, CAST(count(*) AS BIGINT) AS freq, count(*) / any_value(n.n) AS support
FROM occ JOIN n USING (month) GROUP BY month, itemset
