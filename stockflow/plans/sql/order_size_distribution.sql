-- Orders by number of distinct lines.
WITH li AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, count(*) AS lines FROM li GROUP BY order_id),
sizes AS (SELECT CAST(coalesce(per.lines, 0) AS BIGINT) AS lines
          FROM order_headers h LEFT JOIN per ON per.order_id = h.id)
SELECT lines, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM order_headers) AS share
FROM sizes GROUP BY lines
