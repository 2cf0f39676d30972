-- Charged prices against the catalog price per configuration.
WITH li AS (SELECT DISTINCT * FROM order_items)
SELECT c.id AS configuration_id, c.price AS catalog_price, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE li.price_per_unit <> c.price) AS BIGINT) AS off_catalog,
       avg(CASE WHEN c.price <> 0 THEN CAST(li.price_per_unit AS DOUBLE) / CAST(c.price AS DOUBLE) END) AS avg_ratio
FROM li JOIN product_configurations c ON li.configuration_id = c.id
GROUP BY 1, 2
