-- Defects, defective units and losses per configuration.
SELECT b.configuration_id, CAST(count(*) AS BIGINT) AS defects,
       CAST(sum(d.count) AS BIGINT) AS defective_units, CAST(sum(d.losses) AS DECIMAL(18,2)) AS losses,
       CAST(count(DISTINCT d.product_item_id) AS BIGINT) AS batches
FROM defected_products d LEFT JOIN product_items b ON b.id = d.product_item_id
GROUP BY 1
