-- Defective units over units made per warehouse.
WITH x AS (
  SELECT b.storage_field_id, m.count AS made, 0 AS bad FROM manufacturing_items m
  JOIN product_items b ON b.id = m.product_item_id WHERE lower(rtrim(m.status)) = 'made'
  UNION ALL
  SELECT b.storage_field_id, 0, d.count FROM defected_products d
  JOIN product_items b ON b.id = d.product_item_id),
per AS (SELECT storage_field_id, CAST(sum(made) AS BIGINT) AS units_made,
               CAST(sum(bad) AS BIGINT) AS defective_units FROM x GROUP BY 1)
SELECT storage_field_id, units_made, defective_units,
       CASE WHEN units_made = 0 THEN NULL ELSE CAST(defective_units AS DOUBLE) / units_made END AS defect_rate
FROM per
