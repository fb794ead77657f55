-- uses: lines
WITH m AS (
  SELECT customer_id, CAST(date_trunc('month', order_day) AS DATE) AS order_month, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev
  FROM lines WHERE customer_id IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
), f AS (SELECT *, order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new FROM m)
SELECT order_month, is_new, count(*) AS n_customers, CAST(sum(rev) AS DOUBLE) AS total_revenue FROM f GROUP BY ALL
