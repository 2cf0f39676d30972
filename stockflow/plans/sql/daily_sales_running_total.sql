-- Daily units and revenue per product with running totals.
WITH li AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT li.*, h.order_date FROM li JOIN order_headers h ON li.order_id = h.id
  WHERE coalesce(lower(rtrim(h.status)) <> 'cancelled', true)),
daily AS (
  SELECT c.product_id, CAST(s.order_date AS DATE) AS day,
         CAST(sum(s.quantity) AS BIGINT) AS units,
         CAST(sum(s.price_per_unit * s.quantity) AS DECIMAL(18,2)) AS revenue
  FROM sold s JOIN product_configurations c ON s.configuration_id = c.id
  GROUP BY 1, 2)
SELECT product_id, day, units, revenue,
       CAST(sum(units) OVER (PARTITION BY product_id ORDER BY day) AS BIGINT) AS running_units,
       CAST(sum(revenue) OVER (PARTITION BY product_id ORDER BY day) AS DECIMAL(18,2)) AS running_revenue
FROM daily
