-- Orders of the client with the most orders, ties to the lowest id.
WITH top AS (
  SELECT client_id FROM order_headers WHERE client_id IS NOT NULL
  GROUP BY client_id ORDER BY count(*) DESC, client_id LIMIT 1)
SELECT id, order_date, total_price, status FROM order_headers
WHERE client_id = (SELECT client_id FROM top)
