-- Units and revenue by configuration, per product and in total.
WITH li AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT li.*, c.product_id FROM li JOIN order_headers h ON li.order_id = h.id
  LEFT JOIN product_configurations c ON li.configuration_id = c.id
  WHERE coalesce(lower(rtrim(h.status)) <> 'cancelled', true))
SELECT CASE grouping(product_id, configuration_id) WHEN 0 THEN 'configuration'
            WHEN 1 THEN 'product' ELSE 'total' END AS level,
       product_id, configuration_id, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price_per_unit * quantity) AS DECIMAL(18,2)) AS revenue
FROM sold GROUP BY ROLLUP (product_id, configuration_id)
