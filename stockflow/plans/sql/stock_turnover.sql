-- Units sold over current stock per configuration.
WITH li AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT li.* FROM li JOIN order_headers h ON li.order_id = h.id
  WHERE coalesce(lower(rtrim(h.status)) <> 'cancelled', true)),
per AS (SELECT configuration_id, sum(quantity) AS u FROM sold GROUP BY configuration_id)
SELECT c.id AS configuration_id, CAST(coalesce(per.u, 0) AS BIGINT) AS units_sold, c.stock,
       CASE WHEN c.stock = 0 THEN NULL ELSE CAST(coalesce(per.u, 0) AS DOUBLE) / c.stock END AS turnover
FROM product_configurations c LEFT JOIN per ON per.configuration_id = c.id
