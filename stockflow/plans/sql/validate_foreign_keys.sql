-- Child rows whose parent id no row carries.
SELECT DISTINCT * FROM (
  SELECT 'product_configurations' AS table_name, CAST(id AS VARCHAR) AS row_key, 'product_id' AS "column", product_id AS missing_id
  FROM product_configurations WHERE product_id NOT IN (SELECT id FROM products)
  UNION ALL SELECT 'order_headers', CAST(id AS VARCHAR), 'client_id', client_id FROM order_headers
  WHERE client_id NOT IN (SELECT id FROM client_accounts)
  UNION ALL SELECT 'order_items', CAST(id AS VARCHAR), 'order_id', order_id FROM order_items
  WHERE order_id NOT IN (SELECT id FROM order_headers)
  UNION ALL SELECT 'order_items', CAST(id AS VARCHAR), 'configuration_id', configuration_id FROM order_items
  WHERE configuration_id NOT IN (SELECT id FROM product_configurations)
  UNION ALL SELECT 'product_items', CAST(id AS VARCHAR), 'configuration_id', configuration_id FROM product_items
  WHERE configuration_id NOT IN (SELECT id FROM product_configurations)
  UNION ALL SELECT 'product_items', CAST(id AS VARCHAR), 'storage_field_id', storage_field_id FROM product_items
  WHERE storage_field_id NOT IN (SELECT id FROM storage_fields)
  UNION ALL SELECT 'manufacturing_items', CAST(id AS VARCHAR), 'product_item_id', product_item_id FROM manufacturing_items
  WHERE product_item_id NOT IN (SELECT id FROM product_items)
  UNION ALL SELECT 'manufacturing_used_materials', CAST(entry_seq AS VARCHAR), 'manufacturing_item_id', manufacturing_item_id
  FROM manufacturing_used_materials WHERE manufacturing_item_id NOT IN (SELECT id FROM manufacturing_items)
  UNION ALL SELECT 'manufacturing_used_materials', CAST(entry_seq AS VARCHAR), 'raw_material_id', raw_material_id
  FROM manufacturing_used_materials WHERE raw_material_id NOT IN (SELECT id FROM raw_materials)
  UNION ALL SELECT 'defected_products', CAST(id AS VARCHAR), 'product_item_id', product_item_id FROM defected_products
  WHERE product_item_id NOT IN (SELECT id FROM product_items))
