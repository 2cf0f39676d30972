-- Distinct order lines.
SELECT DISTINCT * FROM order_items
