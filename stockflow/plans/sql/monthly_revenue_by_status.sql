-- Orders and revenue per month and status group.
SELECT date_trunc('month', order_date) AS month,
       CASE WHEN lower(rtrim(status)) IN ('new', 'paid', 'shipped', 'cancelled')
            THEN lower(rtrim(status)) ELSE 'invalid' END AS status,
       CAST(count(*) AS BIGINT) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS revenue
FROM order_headers GROUP BY 1, 2
