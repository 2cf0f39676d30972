-- Column rule violations of every stored table.
WITH v AS (
  SELECT 'storage_fields' AS t, CAST(id AS VARCHAR) AS k, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN address IS NULL THEN 'not_null:address' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(code) > 50 THEN 'length:code' END, CASE WHEN length(name) > 100 THEN 'length:name' END,
    CASE WHEN length(address) > 200 THEN 'length:address' END]) AS rule FROM storage_fields
  UNION ALL
  SELECT 'raw_materials', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(name) > 100 THEN 'length:name' END, CASE WHEN stock < 0 THEN 'range:stock' END])
  FROM raw_materials
  UNION ALL
  SELECT 'products', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN has_configurations IS NULL THEN 'not_null:has_configurations' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END, CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(name) > 100 THEN 'length:name' END, CASE WHEN price < 0 THEN 'range:price' END,
    CASE WHEN stock < 0 THEN 'range:stock' END]) FROM products
  UNION ALL
  SELECT 'product_configurations', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN name IS NULL THEN 'not_null:name' END, CASE WHEN is_main IS NULL THEN 'not_null:is_main' END,
    CASE WHEN price IS NULL THEN 'not_null:price' END, CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(name) > 100 THEN 'length:name' END, CASE WHEN price < 0 THEN 'range:price' END,
    CASE WHEN stock < 0 THEN 'range:stock' END]) FROM product_configurations
  UNION ALL
  SELECT 'client_accounts', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'not_null:last_name' END, CASE WHEN phone IS NULL THEN 'not_null:phone' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN length(first_name) > 100 THEN 'length:first_name' END,
    CASE WHEN length(last_name) > 100 THEN 'length:last_name' END,
    CASE WHEN length(phone) > 40 THEN 'length:phone' END,
    CASE WHEN length(email) > 100 THEN 'length:email' END]) FROM client_accounts
  UNION ALL
  SELECT 'order_headers', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN client_id IS NULL THEN 'not_null:client_id' END,
    CASE WHEN total_price IS NULL THEN 'not_null:total_price' END,
    CASE WHEN order_date IS NULL THEN 'not_null:order_date' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN lower(rtrim(status)) NOT IN ('new', 'paid', 'shipped', 'cancelled') THEN 'enum:status' END])
  FROM order_headers
  UNION ALL
  SELECT 'order_items', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN order_id IS NULL THEN 'not_null:order_id' END,
    CASE WHEN configuration_id IS NULL THEN 'not_null:configuration_id' END,
    CASE WHEN price_per_unit IS NULL THEN 'not_null:price_per_unit' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END]) FROM order_items
  UNION ALL
  SELECT 'product_items', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN configuration_id IS NULL THEN 'not_null:configuration_id' END,
    CASE WHEN storage_field_id IS NULL THEN 'not_null:storage_field_id' END,
    CASE WHEN stock IS NULL THEN 'not_null:stock' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END]) FROM product_items
  UNION ALL
  SELECT 'manufacturing_items', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN product_item_id IS NULL THEN 'not_null:product_item_id' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END, CASE WHEN count IS NULL THEN 'not_null:count' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END,
    CASE WHEN lower(rtrim(status)) NOT IN ('new', 'producing', 'made', 'cancelled') THEN 'enum:status' END])
  FROM manufacturing_items
  UNION ALL
  SELECT 'manufacturing_used_materials', CAST(entry_seq AS VARCHAR), unnest([
    CASE WHEN manufacturing_item_id IS NULL THEN 'not_null:manufacturing_item_id' END,
    CASE WHEN raw_material_id IS NULL THEN 'not_null:raw_material_id' END,
    CASE WHEN count IS NULL THEN 'not_null:count' END,
    CASE WHEN recorded_at IS NULL THEN 'not_null:recorded_at' END,
    CASE WHEN entry_seq IS NULL THEN 'not_null:entry_seq' END]) FROM manufacturing_used_materials
  UNION ALL
  SELECT 'defected_products', CAST(id AS VARCHAR), unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN product_item_id IS NULL THEN 'not_null:product_item_id' END,
    CASE WHEN losses IS NULL THEN 'not_null:losses' END, CASE WHEN count IS NULL THEN 'not_null:count' END,
    CASE WHEN created_at IS NULL THEN 'not_null:created_at' END,
    CASE WHEN updated_at IS NULL THEN 'not_null:updated_at' END]) FROM defected_products)
SELECT DISTINCT t AS table_name, k AS row_key, rule FROM v WHERE rule IS NOT NULL
