SELECT 'order_feed' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(order_date AS TIMESTAMP) IS NOT NULL, false)) AS n_failed, count(*) FILTER (WHERE order_date IS NULL) AS n_null FROM order_feed
UNION ALL SELECT 'order_feed', 'discount', count(*) FILTER (WHERE isnan(discount)), count(*) FILTER (WHERE discount IS NULL) FROM order_feed
UNION ALL SELECT 'customer_master', 'join_date', count(*) FILTER (WHERE join_date IS NOT NULL AND NOT coalesce(regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(join_date AS TIMESTAMP) IS NOT NULL, false)), count(*) FILTER (WHERE join_date IS NULL) FROM customer_master
UNION ALL SELECT 'product_catalog', 'launch_date', count(*) FILTER (WHERE launch_date IS NOT NULL AND NOT coalesce(regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(launch_date AS TIMESTAMP) IS NOT NULL, false)), count(*) FILTER (WHERE launch_date IS NULL) FROM product_catalog
UNION ALL SELECT 'product_catalog', 'is_active', count(*) FILTER (WHERE is_active IS NOT NULL AND upper(is_active) NOT IN ('TRUE', 'FALSE')), count(*) FILTER (WHERE is_active IS NULL) FROM product_catalog
