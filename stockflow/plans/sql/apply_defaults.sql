-- Incoming lines as inserts with the omitted audit columns defaulted.
SELECT DISTINCT seq, order_id, configuration_id, price_per_unit, quantity,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at
FROM incoming_order_lines
