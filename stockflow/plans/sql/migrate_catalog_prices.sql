-- Catalog prices rounded to whole units, halves away from zero.
SELECT 'products' AS table_name, id, price AS old_price,
       CAST(sign(price) * floor(abs(price) + 0.5) AS INTEGER) AS new_price FROM products
UNION ALL
SELECT 'product_configurations', id, price, CAST(sign(price) * floor(abs(price) + 0.5) AS INTEGER)
FROM product_configurations
