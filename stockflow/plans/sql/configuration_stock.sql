-- Stock of configuration 1017.
SELECT id AS configuration_id, stock FROM product_configurations WHERE id = 1017
