-- Configuration pairs found together in at least two orders.
WITH li AS (SELECT DISTINCT * FROM order_items),
sold AS (
  SELECT li.* FROM li JOIN order_headers h ON li.order_id = h.id
  WHERE coalesce(lower(rtrim(h.status)) <> 'cancelled', true)),
c AS (SELECT DISTINCT order_id, configuration_id FROM sold WHERE quantity > 0),
n AS (SELECT count(DISTINCT order_id) AS n FROM c)
SELECT a.configuration_id AS config_a, b.configuration_id AS config_b,
       CAST(count(*) AS BIGINT) AS orders, CAST(count(*) AS DOUBLE) / (SELECT n FROM n) AS support
FROM c a JOIN c b ON a.order_id = b.order_id AND a.configuration_id < b.configuration_id
GROUP BY 1, 2 HAVING count(*) >= 2
