-- Order totals recomputed from their distinct lines.
WITH li AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, CAST(sum(price_per_unit * quantity) AS DECIMAL(18,2)) AS s FROM li GROUP BY 1)
SELECT h.id, h.total_price AS old_total, CAST(coalesce(per.s, h.total_price) AS DECIMAL(18,2)) AS new_total,
       coalesce(per.s, h.total_price) <> h.total_price AS changed
FROM order_headers h LEFT JOIN per ON per.order_id = h.id
