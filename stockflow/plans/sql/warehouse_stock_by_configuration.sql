-- Batch count, stock and oldest batch per warehouse and configuration.
SELECT storage_field_id, configuration_id, CAST(count(*) AS BIGINT) AS batches,
       CAST(sum(stock) AS BIGINT) AS stock, min(created_at) AS oldest_created_at
FROM product_items GROUP BY 1, 2
