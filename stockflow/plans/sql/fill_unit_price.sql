-- Effective unit price of each incoming line.
WITH l AS (SELECT DISTINCT * FROM incoming_order_lines)
SELECT l.seq, l.configuration_id, l.price_per_unit AS given_price,
       CASE WHEN l.price_per_unit IS NULL OR l.price_per_unit = 0 THEN c.price ELSE l.price_per_unit END AS price_per_unit
FROM l LEFT JOIN product_configurations c ON c.id = l.configuration_id
