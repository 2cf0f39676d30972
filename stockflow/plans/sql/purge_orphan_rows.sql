-- Row counts after removing rows with a missing parent, transitively.
WITH p AS (SELECT * FROM products),
pc AS (SELECT * FROM product_configurations WHERE product_id IN (SELECT id FROM p)),
ca AS (SELECT * FROM client_accounts),
oh AS (SELECT * FROM order_headers WHERE client_id IN (SELECT id FROM ca)),
oi AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM oh) AND configuration_id IN (SELECT id FROM pc)),
pi AS (SELECT * FROM product_items WHERE configuration_id IN (SELECT id FROM pc)
       AND storage_field_id IN (SELECT id FROM storage_fields)),
mi AS (SELECT * FROM manufacturing_items WHERE product_item_id IN (SELECT id FROM pi)),
mu AS (SELECT * FROM manufacturing_used_materials WHERE manufacturing_item_id IN (SELECT id FROM mi)
       AND raw_material_id IN (SELECT id FROM raw_materials)),
dp AS (SELECT * FROM defected_products WHERE product_item_id IN (SELECT id FROM pi)),
c AS (
  SELECT 'storage_fields' AS table_name, (SELECT count(*) FROM storage_fields) AS b, (SELECT count(*) FROM storage_fields) AS a
  UNION ALL SELECT 'raw_materials', (SELECT count(*) FROM raw_materials), (SELECT count(*) FROM raw_materials)
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM p)
  UNION ALL SELECT 'product_configurations', (SELECT count(*) FROM product_configurations), (SELECT count(*) FROM pc)
  UNION ALL SELECT 'client_accounts', (SELECT count(*) FROM client_accounts), (SELECT count(*) FROM ca)
  UNION ALL SELECT 'order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM oh)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM oi)
  UNION ALL SELECT 'product_items', (SELECT count(*) FROM product_items), (SELECT count(*) FROM pi)
  UNION ALL SELECT 'manufacturing_items', (SELECT count(*) FROM manufacturing_items), (SELECT count(*) FROM mi)
  UNION ALL SELECT 'manufacturing_used_materials', (SELECT count(*) FROM manufacturing_used_materials), (SELECT count(*) FROM mu)
  UNION ALL SELECT 'defected_products', (SELECT count(*) FROM defected_products), (SELECT count(*) FROM dp))
SELECT table_name, CAST(b AS BIGINT) AS rows_before, CAST(b - a AS BIGINT) AS rows_removed, CAST(a AS BIGINT) AS rows_after FROM c
