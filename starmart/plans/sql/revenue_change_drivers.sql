-- uses: fact
WITH sold AS (
  SELECT category, product_id,
         coalesce(sum(quantity) FILTER (order_year = 2024), 0) AS u0, coalesce(sum(quantity) FILTER (order_year = 2025), 0) AS u1,
         coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (order_year = 2024), 0)::DOUBLE AS r0,
         coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (order_year = 2025), 0)::DOUBLE AS r1
  FROM fact WHERE order_year IN (2024, 2025) AND category IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL AND revenue IS NOT NULL
  GROUP BY category, product_id
)
SELECT category, round(sum(r0), 2) AS revenue_before, round(sum(r1), 2) AS revenue_after,
       round(coalesce(sum((u1 - u0) * r0 / u0) FILTER (u0 > 0 AND u1 > 0), 0), 2) AS volume_effect,
       round(coalesce(sum((r1 / u1 - r0 / u0) * u1) FILTER (u0 > 0 AND u1 > 0), 0), 2) AS price_effect,
       round(coalesce(sum(r1 - r0) FILTER (NOT (u0 > 0 AND u1 > 0)), 0), 2) AS range_effect
FROM sold GROUP BY category
