-- uses: lines fact
SELECT 'sales' AS table_name, count(*) AS n_rows, CAST(10 AS BIGINT) AS n_cols FROM order_feed
UNION ALL SELECT 'customers', count(*), 10 FROM customer_master
UNION ALL SELECT 'products', count(*), 10 FROM product_catalog
UNION ALL SELECT 'fact_orders', count(*), 37 FROM fact
UNION ALL SELECT 'dim_customers', count(*), 11 FROM customer_master
UNION ALL SELECT 'dim_products', count(*), 11 FROM product_catalog WHERE upper(is_active) = 'TRUE'
UNION ALL SELECT 'summary_by_region', count(*), 7 FROM (
  SELECT DISTINCT region, order_year, order_quarter FROM fact
  WHERE region IS NOT NULL AND order_year IS NOT NULL AND order_quarter IS NOT NULL)
UNION ALL SELECT 'summary_by_product', count(*), 6 FROM (
  SELECT DISTINCT product_name, category FROM fact WHERE product_name IS NOT NULL AND category IS NOT NULL)
UNION ALL SELECT 'summary_by_rep', count(*), 5 FROM (
  SELECT DISTINCT sales_rep, region FROM fact WHERE sales_rep IS NOT NULL AND region IS NOT NULL)
