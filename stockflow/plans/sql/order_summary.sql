-- The order summary view.
SELECT o.id AS order_id, o.order_date, c.first_name || ' ' || c.last_name AS client_name, o.total_price
FROM order_headers o JOIN client_accounts c ON o.client_id = c.id
