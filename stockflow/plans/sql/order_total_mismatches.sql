-- Orders whose stored total differs from the value of their lines.
WITH li AS (SELECT DISTINCT * FROM order_items),
per AS (SELECT order_id, CAST(sum(price_per_unit * quantity) AS DECIMAL(18,2)) AS line_total,
               CAST(count(*) AS BIGINT) AS lines FROM li GROUP BY order_id)
SELECT h.id, h.total_price AS stored_total, per.line_total,
       CAST(h.total_price - per.line_total AS DECIMAL(18,2)) AS difference, per.lines
FROM order_headers h JOIN per ON per.order_id = h.id
WHERE h.total_price <> per.line_total
