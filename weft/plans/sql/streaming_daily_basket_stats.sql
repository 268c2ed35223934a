WITH b AS (
  SELECT txn_id, store_id, txn_ts, line,
         list_sort(list_distinct(list_filter(string_split(coalesce(line, ''), ' '), lambda x: x <> ''))) AS items
  FROM (SELECT DISTINCT ON (txn_id) txn_id, store_id, txn_ts, line FROM txn_lines)
), n AS (
  SELECT CAST(count(*) AS BIGINT) AS n FROM b
)
SELECT store_id, CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS baskets,
       CAST(sum(CASE WHEN len(items) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_baskets,
       CAST(sum(len(items)) AS BIGINT) AS items
FROM b GROUP BY 1, 2
