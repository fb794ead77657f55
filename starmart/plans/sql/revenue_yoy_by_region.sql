-- uses: lines fact
WITH y AS (
  SELECT region, order_year, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev
  FROM fact WHERE region IS NOT NULL AND order_year IS NOT NULL GROUP BY ALL
)
SELECT a.region, a.order_year, CAST(a.rev AS DOUBLE) AS total_revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN round_even(CAST(a.rev - b.rev AS DOUBLE) / CAST(b.rev AS DOUBLE) * 100 * 100, 0) / 100 + 0.0 END AS yoy_pct
FROM y a LEFT JOIN y b ON a.region = b.region AND b.order_year = a.order_year - 1
