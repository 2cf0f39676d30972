-- Materials that open jobs need beyond stock.
WITH r AS (SELECT DISTINCT * FROM manufacturing_used_materials),
u AS (SELECT manufacturing_item_id, raw_material_id, arg_max(count, entry_seq) AS count
      FROM r GROUP BY 1, 2),
o AS (SELECT u.* FROM u WHERE manufacturing_item_id IN
        (SELECT id FROM manufacturing_items WHERE lower(rtrim(status)) IN ('new', 'producing'))),
per AS (SELECT raw_material_id, CAST(sum(count) AS BIGINT) AS demand,
               CAST(count(DISTINCT manufacturing_item_id) AS BIGINT) AS open_jobs FROM o GROUP BY 1)
SELECT per.raw_material_id, per.demand, per.open_jobs, m.stock,
       CAST(per.demand - m.stock AS BIGINT) AS shortfall
FROM per LEFT JOIN raw_materials m ON m.id = per.raw_material_id
WHERE m.stock IS NULL OR per.demand > m.stock
