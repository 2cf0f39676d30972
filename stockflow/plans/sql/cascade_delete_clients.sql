-- Row counts after deleting clients with id divisible by 97, their orders and lines.
WITH dc AS (SELECT id FROM client_accounts WHERE id % 97 = 0),
do_ AS (SELECT id FROM order_headers WHERE client_id IN (SELECT id FROM dc)),
c AS (
  SELECT 'client_accounts' AS table_name, count(*) AS b,
         count(*) FILTER (WHERE id IN (SELECT id FROM dc)) AS d FROM client_accounts
  UNION ALL SELECT 'order_headers', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM do_)) FROM order_headers
  UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE order_id IN (SELECT id FROM do_)) FROM order_items)
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(d AS BIGINT) AS rows_deleted,
       CAST(b - d AS BIGINT) AS rows_after FROM c
