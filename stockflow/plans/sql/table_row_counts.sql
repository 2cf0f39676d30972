-- Rows of every stored table.
SELECT "Table", CAST("Rows" AS BIGINT) AS "Rows" FROM (
  SELECT 'storage_fields' AS "Table", count(*) AS "Rows" FROM storage_fields
  UNION ALL SELECT 'raw_materials', count(*) FROM raw_materials
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'product_configurations', count(*) FROM product_configurations
  UNION ALL SELECT 'client_accounts', count(*) FROM client_accounts
  UNION ALL SELECT 'order_headers', count(*) FROM order_headers
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'product_items', count(*) FROM product_items
  UNION ALL SELECT 'manufacturing_items', count(*) FROM manufacturing_items
  UNION ALL SELECT 'manufacturing_used_materials', count(*) FROM manufacturing_used_materials
  UNION ALL SELECT 'defected_products', count(*) FROM defected_products)
ORDER BY "Table"
