-- Product, configuration and batch stock side by side.
WITH b AS (SELECT configuration_id, sum(stock) AS s, count(*) AS n FROM product_items GROUP BY 1)
SELECT c.id AS configuration_id, c.product_id, c.stock AS config_stock,
       CAST(coalesce(b.s, 0) AS BIGINT) AS batch_stock, CAST(coalesce(b.n, 0) AS BIGINT) AS batches,
       p.stock AS product_stock, CAST(c.stock - coalesce(b.s, 0) AS BIGINT) AS gap
FROM product_configurations c LEFT JOIN b ON b.configuration_id = c.id
LEFT JOIN products p ON p.id = c.product_id
