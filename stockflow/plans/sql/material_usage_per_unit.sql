-- Material used per finished unit by configuration.
WITH r AS (SELECT DISTINCT * FROM manufacturing_used_materials),
u AS (SELECT manufacturing_item_id, raw_material_id, arg_max(count, entry_seq) AS count
      FROM r GROUP BY 1, 2),
j AS (SELECT m.id, b.configuration_id, m.count AS units FROM manufacturing_items m
      JOIN product_items b ON b.id = m.product_item_id
      WHERE lower(rtrim(m.status)) = 'made' AND m.count > 0)
SELECT j.configuration_id, u.raw_material_id, CAST(count(DISTINCT j.id) AS BIGINT) AS jobs,
       CAST(sum(u.count) AS BIGINT) AS material_used, CAST(sum(j.units) AS BIGINT) AS units_made,
       CAST(sum(u.count) AS DOUBLE) / CAST(sum(j.units) AS DOUBLE) AS per_unit
FROM u JOIN j ON j.id = u.manufacturing_item_id
GROUP BY 1, 2
