-- Order count, revenue and first and last order per client.
WITH o AS (SELECT * FROM order_headers WHERE coalesce(lower(rtrim(status)) <> 'cancelled', true)),
per AS (SELECT client_id, count(*) AS orders, sum(total_price) AS revenue,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM o GROUP BY client_id)
SELECT c.id AS client_id, CAST(coalesce(per.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(per.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       per.first_order_date, per.last_order_date
FROM client_accounts c LEFT JOIN per ON per.client_id = c.id
