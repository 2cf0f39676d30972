-- Jobs and units per configuration and status group.
SELECT b.configuration_id,
       CASE WHEN lower(rtrim(m.status)) IN ('new', 'producing', 'made', 'cancelled')
            THEN lower(rtrim(m.status)) ELSE 'invalid' END AS status,
       CAST(count(*) AS BIGINT) AS jobs, CAST(sum(m.count) AS BIGINT) AS units
FROM manufacturing_items m LEFT JOIN product_items b ON b.id = m.product_item_id
GROUP BY 1, 2
