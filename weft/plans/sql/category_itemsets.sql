WITH RECURSIVE b AS (
  SELECT txn_id, list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, line FROM txn_lines)
), cb AS (
  SELECT b.txn_id, list_sort(list_distinct(list_filter(list(c.category), lambda x: x IS NOT NULL))) AS cats
  FROM b LEFT JOIN (SELECT txn_id, unnest(items) AS item FROM b) u USING (txn_id)
  LEFT JOIN item_catalog c ON c.item_code = u.item GROUP BY b.txn_id
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(ceil(count(*) * 0.05) AS BIGINT) AS min_count FROM cb
), o1 AS (
  SELECT txn_id, unnest(cats) AS item FROM cb
), f1 AS (
  SELECT item FROM o1 GROUP BY item HAVING count(*) >= (SELECT min_count FROM n)
), occ(k, txn_id, itemset) AS (
  SELECT 1, txn_id, [item] FROM o1 WHERE item IN (SELECT item FROM f1)
  UNION ALL
  SELECT k, txn_id, itemset FROM (
    SELECT o.k + 1 AS k, o.txn_id, list_append(o.itemset, x.item) AS itemset,
           count(*) OVER (PARTITION BY list_append(o.itemset, x.item)) AS c
    FROM occ o JOIN o1 x ON x.txn_id = o.txn_id AND x.item > o.itemset[-1]
  ) WHERE c >= (SELECT min_count FROM n)
)
SELECT itemset AS categories, CAST(count(*) AS BIGINT) AS freq, count(*) / (SELECT n FROM n) AS support
FROM occ GROUP BY itemset
