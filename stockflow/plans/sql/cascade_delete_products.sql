-- Row counts after deleting products with id divisible by 50 and every dependent row.
WITH dp AS (SELECT id FROM products WHERE id % 50 = 0),
dc AS (SELECT id FROM product_configurations WHERE product_id IN (SELECT id FROM dp)),
db AS (SELECT id FROM product_items WHERE configuration_id IN (SELECT id FROM dc)),
dj AS (SELECT id FROM manufacturing_items WHERE product_item_id IN (SELECT id FROM db)),
c AS (
  SELECT 'storage_fields' AS table_name, count(*) AS b, 0 AS d FROM storage_fields
  UNION ALL SELECT 'raw_materials', count(*), 0 FROM raw_materials
  UNION ALL SELECT 'products', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM dp)) FROM products
  UNION ALL SELECT 'product_configurations', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM dc)) FROM product_configurations
  UNION ALL SELECT 'client_accounts', count(*), 0 FROM client_accounts
  UNION ALL SELECT 'order_headers', count(*), 0 FROM order_headers
  UNION ALL SELECT 'order_items', count(*), count(*) FILTER (WHERE configuration_id IN (SELECT id FROM dc)) FROM order_items
  UNION ALL SELECT 'product_items', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM db)) FROM product_items
  UNION ALL SELECT 'manufacturing_items', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM dj)) FROM manufacturing_items
  UNION ALL SELECT 'manufacturing_used_materials', count(*), count(*) FILTER (WHERE manufacturing_item_id IN (SELECT id FROM dj)) FROM manufacturing_used_materials
  UNION ALL SELECT 'defected_products', count(*), count(*) FILTER (WHERE product_item_id IN (SELECT id FROM db)) FROM defected_products)
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(d AS BIGINT) AS rows_deleted,
       CAST(b - d AS BIGINT) AS rows_after FROM c
