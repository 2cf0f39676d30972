-- Ten clients with the highest revenue in each month.
WITH per AS (
  SELECT date_trunc('month', order_date) AS month, client_id,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue, CAST(count(*) AS BIGINT) AS orders
  FROM order_headers WHERE coalesce(lower(rtrim(status)) <> 'cancelled', true)
  GROUP BY 1, 2)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC, client_id) AS INTEGER) AS rank,
       client_id, revenue, orders
FROM per QUALIFY rank <= 10
