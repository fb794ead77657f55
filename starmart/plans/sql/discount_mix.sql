-- uses: lines fact
WITH g AS (
  SELECT order_year, high_discount, count(*) AS n_lines, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue,
         round_even(sum(quantity) * 100.0 / count(quantity), 0) / 100 + 0.0 AS avg_quantity
  FROM fact WHERE order_year IS NOT NULL GROUP BY ALL
)
SELECT *, n_lines / sum(n_lines) OVER (PARTITION BY order_year) AS line_share FROM g
