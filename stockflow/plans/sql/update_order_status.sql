-- Orders still new and placed before 2025-12-20 become cancelled.
SELECT id,
       CASE WHEN order_date < TIMESTAMPTZ '2025-12-20 00:00:00+00' AND lower(rtrim(status)) = 'new'
            THEN 'cancelled' ELSE status END AS status,
       CASE WHEN order_date < TIMESTAMPTZ '2025-12-20 00:00:00+00' AND lower(rtrim(status)) = 'new'
                 AND status <> 'cancelled'
            THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE updated_at END AS updated_at,
       coalesce(order_date < TIMESTAMPTZ '2025-12-20 00:00:00+00' AND lower(rtrim(status)) = 'new'
                AND status <> 'cancelled', false) AS changed
FROM order_headers
