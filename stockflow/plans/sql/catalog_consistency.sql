-- Variant problems per product.
WITH per AS (SELECT product_id, count(*) AS n, count(*) FILTER (WHERE is_main) AS m
             FROM product_configurations GROUP BY 1)
SELECT p.id AS product_id, CAST(coalesce(n, 0) AS BIGINT) AS configurations,
       CAST(coalesce(m, 0) AS BIGINT) AS main_configurations, p.has_configurations,
       CASE WHEN coalesce(n, 0) = 0 THEN 'no_configuration' WHEN coalesce(m, 0) = 0 THEN 'no_main'
            WHEN m > 1 THEN 'several_main'
            WHEN NOT coalesce(p.has_configurations, false) THEN 'flag_mismatch' END AS problem
FROM products p LEFT JOIN per ON per.product_id = p.id
