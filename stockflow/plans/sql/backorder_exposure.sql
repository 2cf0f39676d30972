-- Configurations whose units on open orders exceed their stock.
WITH li AS (SELECT DISTINCT * FROM order_items),
op AS (
  SELECT li.* FROM li JOIN order_headers h ON li.order_id = h.id
  WHERE lower(rtrim(h.status)) IN ('new', 'paid')),
per AS (SELECT configuration_id, CAST(sum(quantity) AS BIGINT) AS open_units,
               CAST(count(DISTINCT order_id) AS BIGINT) AS open_orders FROM op GROUP BY 1)
SELECT per.configuration_id, per.open_units, per.open_orders, c.stock,
       CAST(per.open_units - c.stock AS BIGINT) AS shortfall
FROM per LEFT JOIN product_configurations c ON c.id = per.configuration_id
WHERE c.stock IS NULL OR per.open_units > c.stock
