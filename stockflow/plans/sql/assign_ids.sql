-- New ids for orders named by incoming lines but absent from the headers.
WITH n AS (SELECT order_id AS request_key, min(seq) AS first_seq FROM incoming_order_lines
           WHERE order_id NOT IN (SELECT id FROM order_headers) GROUP BY 1)
SELECT request_key, first_seq,
       (SELECT coalesce(max(id), 0) FROM order_headers) + row_number() OVER (ORDER BY first_seq, request_key) AS new_id
FROM n
