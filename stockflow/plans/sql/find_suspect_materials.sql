-- Defective batches per raw material against the share of their configurations.
WITH used AS (
  SELECT manufacturing_item_id, raw_material_id, arg_max("count", entry_seq) AS n
  FROM manufacturing_used_materials GROUP BY 1, 2),
contained AS (
  SELECT DISTINCT m.product_item_id AS batch_id, u.raw_material_id
  FROM used u JOIN manufacturing_items m ON m.id = u.manufacturing_item_id
  WHERE u.n > 0 AND lower(rtrim(m.status)) = 'made'),
compared AS (
  SELECT b.id AS batch_id, b.configuration_id,
         CAST(b.id IN (SELECT product_item_id FROM defected_products WHERE "count" > 0) AS INT) AS defective
  FROM product_items b WHERE b.id IN (SELECT batch_id FROM contained)),
share AS (SELECT configuration_id, avg(defective) AS share FROM compared GROUP BY 1)
SELECT raw_material_id, count(*) AS batches, CAST(sum(defective) AS BIGINT) AS defective_batches,
       sum(share) AS expected, sum(defective) / nullif(sum(share), 0) AS ratio
FROM contained JOIN compared USING (batch_id) JOIN share USING (configuration_id) GROUP BY 1
