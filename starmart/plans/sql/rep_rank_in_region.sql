-- uses: lines fact
WITH r AS (
  SELECT sales_rep, region, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue FROM fact WHERE sales_rep IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)
SELECT region, sales_rep, total_revenue, CAST(rank() OVER (PARTITION BY region ORDER BY total_revenue DESC) AS INTEGER) AS rank FROM r
