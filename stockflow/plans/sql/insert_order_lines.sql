-- Plain inserts of incoming lines with rule checks and new ids.
WITH l AS (SELECT DISTINCT seq, order_id, configuration_id, price_per_unit, quantity FROM incoming_order_lines),
c AS (
  SELECT seq, CASE WHEN quantity IS NULL OR price_per_unit IS NULL THEN 'not_null'
                   WHEN order_id NOT IN (SELECT id FROM order_headers)
                     OR configuration_id NOT IN (SELECT id FROM product_configurations) THEN 'foreign_key'
                   ELSE 'inserted' END AS outcome
  FROM l)
SELECT seq, outcome,
       CASE WHEN outcome = 'inserted' THEN (SELECT max(id) FROM order_items)
            + row_number() OVER (PARTITION BY outcome = 'inserted' ORDER BY seq) END AS id
FROM c
