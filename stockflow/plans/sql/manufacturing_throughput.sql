-- Finished jobs and units per warehouse and month.
SELECT b.storage_field_id, date_trunc('month', m.updated_at) AS month,
       CAST(count(*) AS BIGINT) AS jobs, CAST(sum(m.count) AS BIGINT) AS units
FROM manufacturing_items m LEFT JOIN product_items b ON b.id = m.product_item_id
WHERE lower(rtrim(m.status)) = 'made'
GROUP BY 1, 2
