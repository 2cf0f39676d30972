-- One row per incoming seq with its number of deliveries.
SELECT seq, order_id, configuration_id, price_per_unit, quantity, event_time, arrival_time,
       CAST(count(*) AS BIGINT) AS deliveries
FROM incoming_order_lines GROUP BY ALL
