-- uses: lines
WITH d AS (
  SELECT region, order_day, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS day_revenue
  FROM lines WHERE region IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
), st AS (SELECT region, avg(day_revenue) AS mu, stddev_pop(day_revenue) AS sd FROM d GROUP BY ALL)
SELECT region, order_day, day_revenue, round_even((day_revenue - mu) / sd * 100, 0) / 100 + 0.0 AS z
FROM d JOIN st USING (region) WHERE sd > 0 AND abs(day_revenue - mu) > 3 * sd
