-- Oldest batch whose stored stock covers each line on its own.
WITH l AS (SELECT DISTINCT seq, configuration_id, quantity FROM incoming_order_lines),
c AS (
  SELECT l.seq, b.id, row_number() OVER (PARTITION BY l.seq ORDER BY b.created_at, b.id) AS rn
  FROM l JOIN product_items b ON b.configuration_id = l.configuration_id AND b.stock >= l.quantity)
SELECT l.seq, l.configuration_id, l.quantity, c.id AS batch_id
FROM l LEFT JOIN c ON c.seq = l.seq AND c.rn = 1
