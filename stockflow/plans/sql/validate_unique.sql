-- Rows breaking a primary or unique key; the earliest holder keeps the value.
WITH
sf AS (SELECT DISTINCT * FROM storage_fields), rm AS (SELECT DISTINCT * FROM raw_materials),
pr AS (SELECT DISTINCT * FROM products), pc AS (SELECT DISTINCT * FROM product_configurations),
ca AS (SELECT DISTINCT * FROM client_accounts), oh AS (SELECT DISTINCT * FROM order_headers),
oi AS (SELECT DISTINCT * FROM order_items), pi AS (SELECT DISTINCT * FROM product_items),
mi AS (SELECT DISTINCT * FROM manufacturing_items), mu AS (SELECT DISTINCT * FROM manufacturing_used_materials),
dp AS (SELECT DISTINCT * FROM defected_products),
k AS (
  SELECT 'storage_fields' AS t, 'id' AS kn, CAST(id AS VARCHAR) AS rk, CAST(id AS VARCHAR) AS kv, CAST(id AS VARCHAR) AS g, created_at AS o1, id AS o2 FROM sf
  UNION ALL SELECT 'storage_fields', 'code', CAST(id AS VARCHAR), code, strip_accents(lower(rtrim(code))), created_at, id FROM sf WHERE code IS NOT NULL
  UNION ALL SELECT 'raw_materials', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM rm
  UNION ALL SELECT 'products', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM pr
  UNION ALL SELECT 'product_configurations', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM pc
  UNION ALL SELECT 'client_accounts', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM ca
  UNION ALL SELECT 'client_accounts', 'email', CAST(id AS VARCHAR), email, strip_accents(lower(rtrim(email))), created_at, id FROM ca WHERE email IS NOT NULL
  UNION ALL SELECT 'client_accounts', 'phone', CAST(id AS VARCHAR), phone, strip_accents(lower(rtrim(phone))), created_at, id FROM ca WHERE phone IS NOT NULL
  UNION ALL SELECT 'order_headers', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM oh
  UNION ALL SELECT 'order_items', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM oi
  UNION ALL SELECT 'product_items', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM pi
  UNION ALL SELECT 'manufacturing_items', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM mi
  UNION ALL SELECT 'manufacturing_used_materials', 'manufacturing_item_id+raw_material_id', CAST(entry_seq AS VARCHAR),
         CAST(manufacturing_item_id AS VARCHAR) || '+' || CAST(raw_material_id AS VARCHAR),
         CAST(manufacturing_item_id AS VARCHAR) || '+' || CAST(raw_material_id AS VARCHAR), NULL, -entry_seq FROM mu
  UNION ALL SELECT 'defected_products', 'id', CAST(id AS VARCHAR), CAST(id AS VARCHAR), CAST(id AS VARCHAR), created_at, id FROM dp),
r AS (SELECT *, first_value(rk) OVER w AS holder, row_number() OVER w AS place FROM k
      WINDOW w AS (PARTITION BY t, kn, g ORDER BY o1, o2))
SELECT t AS table_name, kn AS key_name, rk AS row_key, kv AS key_value, holder AS holder_key
FROM r WHERE place > 1
