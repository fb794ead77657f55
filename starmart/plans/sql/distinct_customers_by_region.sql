-- uses: lines
SELECT region, CAST(year(order_day) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS n_customers, count(DISTINCT order_id) AS n_orders
FROM lines WHERE region IS NOT NULL AND customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
