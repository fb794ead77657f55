-- uses: lines fact
SELECT 'fact_orders' AS table_name, count(*) AS n_rows FROM fact
UNION ALL SELECT 'dim_customers', count(*) FROM customer_master
UNION ALL SELECT 'dim_products', count(*) FROM product_catalog WHERE upper(is_active) = 'TRUE'
UNION ALL SELECT 'summary_by_region', count(*) FROM (
  SELECT DISTINCT region, order_year, order_quarter FROM fact
  WHERE region IS NOT NULL AND order_year IS NOT NULL AND order_quarter IS NOT NULL)
UNION ALL SELECT 'summary_by_product', count(*) FROM (
  SELECT DISTINCT product_name, category FROM fact WHERE product_name IS NOT NULL AND category IS NOT NULL)
UNION ALL SELECT 'summary_by_rep', count(*) FROM (
  SELECT DISTINCT sales_rep, region FROM fact WHERE sales_rep IS NOT NULL AND region IS NOT NULL)
