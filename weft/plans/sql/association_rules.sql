WITH RECURSIVE b AS (
  SELECT txn_id, list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, line FROM txn_lines)
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(ceil(count(*) * 0.02) AS BIGINT) AS min_count FROM b
), o1 AS (
  SELECT txn_id, unnest(items) AS item FROM b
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
), fi AS (
  SELECT itemset, CAST(k AS INTEGER) AS size, CAST(count(*) AS BIGINT) AS freq,
         count(*) / (SELECT n FROM n) AS support
  FROM occ GROUP BY itemset, k
)
, r AS (
  SELECT s.itemset AS s, s.freq, y.item AS consequent, list_filter(s.itemset, lambda x: x <> y.item) AS antecedent
  FROM fi s, (SELECT unnest(itemset) AS item, itemset FROM fi) y
  WHERE s.size >= 2 AND y.itemset = s.itemset
)
SELECT r.antecedent, r.consequent, r.freq, r.freq / (SELECT n FROM n) AS support,
       r.freq / x.freq AS confidence,
       (r.freq / x.freq) / (one.freq / (SELECT n FROM n)) AS lift
FROM r JOIN fi x ON x.itemset = r.antecedent JOIN fi one ON one.itemset = [r.consequent]
WHERE r.freq / x.freq >= 0.5
