-- uses: lines
SELECT customer_id, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, min(order_day) AS first_order,
       max(order_day) AS last_order, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue
FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
