-- Ten numbered warehouses with codes padded to at least two digits.
SELECT CAST(i AS BIGINT) AS id,
       'WH-' || CASE WHEN i < 10 THEN '0' || CAST(i AS VARCHAR) ELSE CAST(i AS VARCHAR) END AS code,
       'Warehouse ' || CAST(i AS VARCHAR) AS name, 'Address ' || CAST(i AS VARCHAR) AS address,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS updated_at
FROM range(1, 11) AS r(i)
