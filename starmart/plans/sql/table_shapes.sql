SELECT 'order_feed' AS table_name, count(*) AS n_rows, CAST(10 AS BIGINT) AS n_cols FROM order_feed
UNION ALL SELECT 'customer_master', count(*), 10 FROM customer_master
UNION ALL SELECT 'product_catalog', count(*), 10 FROM product_catalog
