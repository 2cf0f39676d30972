-- Top ten configurations by units sold over orders that are not cancelled.
WITH li AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT li.* FROM li JOIN order_headers h ON li.order_id = h.id
  WHERE coalesce(lower(rtrim(h.status)) <> 'cancelled', true)),
per AS (
  SELECT configuration_id, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(price_per_unit * quantity) AS DECIMAL(18,2)) AS revenue
  FROM sold GROUP BY configuration_id)
SELECT CAST(row_number() OVER (ORDER BY units DESC, revenue DESC, configuration_id) AS INTEGER) AS rank,
       configuration_id, units, revenue
FROM per
QUALIFY rank <= 10
