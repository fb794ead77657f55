-- uses: lines fact
WITH r AS (
  SELECT category, product_id, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev, min(product_name) AS product_name
  FROM fact WHERE category IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY rev DESC, product_id ASC) AS rk FROM r
)
SELECT category, CAST(rk AS INTEGER) AS rank, product_id, product_name, CAST(rev AS DOUBLE) AS total_revenue FROM k WHERE rk <= 10
