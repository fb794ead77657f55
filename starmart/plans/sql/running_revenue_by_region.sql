-- uses: lines
WITH d AS (
  SELECT region, order_day, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev
  FROM lines WHERE region IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
)
SELECT region, order_day, CAST(rev AS DOUBLE) AS day_revenue,
       CAST(sum(rev) OVER (PARTITION BY region ORDER BY order_day) AS DOUBLE) AS running_revenue
FROM d
