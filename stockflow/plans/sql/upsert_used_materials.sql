-- One row per job and material, the latest report winning.
WITH r AS (SELECT DISTINCT * FROM manufacturing_used_materials)
SELECT manufacturing_item_id, raw_material_id, arg_max(count, entry_seq) AS count,
       arg_max(recorded_at, entry_seq) AS recorded_at, max(entry_seq) AS entry_seq,
       CAST(count(*) AS BIGINT) AS reports
FROM r GROUP BY 1, 2
