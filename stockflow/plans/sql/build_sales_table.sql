-- Every distinct order line with its order, client, product and catalog price.
SELECT l.id AS line_id, l.order_id, o.order_date,
       CASE WHEN o.id IS NULL THEN NULL
            WHEN lower(rtrim(o.status)) IN ('new', 'paid', 'shipped', 'cancelled') THEN lower(rtrim(o.status))
            ELSE 'invalid' END AS status,
       o.client_id, a.first_name || ' ' || a.last_name AS client_name, c.product_id, p.name AS product_name,
       l.configuration_id, c.price AS catalog_price, l.price_per_unit, l.quantity,
       CAST(l.price_per_unit * l.quantity AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT * FROM order_items) l
LEFT JOIN order_headers o ON o.id = l.order_id
LEFT JOIN client_accounts a ON a.id = o.client_id
LEFT JOIN product_configurations c ON c.id = l.configuration_id
LEFT JOIN products p ON p.id = c.product_id
