-- Material used by finished jobs against stock.
WITH r AS (SELECT DISTINCT * FROM manufacturing_used_materials),
u AS (SELECT manufacturing_item_id, raw_material_id, arg_max(count, entry_seq) AS count
      FROM r GROUP BY 1, 2),
f AS (SELECT u.* FROM u WHERE manufacturing_item_id IN
        (SELECT id FROM manufacturing_items WHERE lower(rtrim(status)) = 'made')),
per AS (SELECT raw_material_id, sum(count) AS used, count(DISTINCT manufacturing_item_id) AS jobs
        FROM f GROUP BY 1)
SELECT m.id AS raw_material_id, CAST(coalesce(per.used, 0) AS BIGINT) AS used,
       CAST(coalesce(per.jobs, 0) AS BIGINT) AS jobs, m.stock,
       CASE WHEN m.stock = 0 THEN NULL ELSE CAST(coalesce(per.used, 0) AS DOUBLE) / m.stock END AS used_to_stock
FROM raw_materials m LEFT JOIN per ON per.raw_material_id = m.id
