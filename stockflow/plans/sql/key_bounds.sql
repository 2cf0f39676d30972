-- Key bounds of each table's first column.
SELECT 'storage_fields' AS table_name, min(id) AS min_key, max(id) AS max_key, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT id) AS BIGINT) AS distinct_keys FROM storage_fields
UNION ALL SELECT 'raw_materials', min(id), max(id), count(*), count(DISTINCT id) FROM raw_materials
UNION ALL SELECT 'products', min(id), max(id), count(*), count(DISTINCT id) FROM products
UNION ALL SELECT 'product_configurations', min(id), max(id), count(*), count(DISTINCT id) FROM product_configurations
UNION ALL SELECT 'client_accounts', min(id), max(id), count(*), count(DISTINCT id) FROM client_accounts
UNION ALL SELECT 'order_headers', min(id), max(id), count(*), count(DISTINCT id) FROM order_headers
UNION ALL SELECT 'order_items', min(id), max(id), count(*), count(DISTINCT id) FROM order_items
UNION ALL SELECT 'product_items', min(id), max(id), count(*), count(DISTINCT id) FROM product_items
UNION ALL SELECT 'manufacturing_items', min(id), max(id), count(*), count(DISTINCT id) FROM manufacturing_items
UNION ALL SELECT 'manufacturing_used_materials', min(manufacturing_item_id), max(manufacturing_item_id), count(*), count(DISTINCT manufacturing_item_id) FROM manufacturing_used_materials
UNION ALL SELECT 'defected_products', min(id), max(id), count(*), count(DISTINCT id) FROM defected_products
UNION ALL SELECT 'incoming_order_lines', min(seq), max(seq), count(*), count(DISTINCT seq) FROM incoming_order_lines
