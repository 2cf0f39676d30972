-- Hours from order to last update of shipped orders, per month.
SELECT date_trunc('month', order_date) AS month, CAST(count(*) AS BIGINT) AS orders,
       avg((epoch_us(updated_at) - epoch_us(order_date)) / 3600e6) AS avg_hours,
       max((epoch_us(updated_at) - epoch_us(order_date)) / 3600e6) AS max_hours
FROM order_headers WHERE lower(rtrim(status)) = 'shipped'
GROUP BY 1
