-- uses: lines fact
SELECT region, CASE WHEN count(*) FILTER (WHERE order_quarter = 1) > 0 THEN CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (WHERE order_quarter = 1), 0) AS DOUBLE) END AS q1, CASE WHEN count(*) FILTER (WHERE order_quarter = 2) > 0 THEN CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (WHERE order_quarter = 2), 0) AS DOUBLE) END AS q2, CASE WHEN count(*) FILTER (WHERE order_quarter = 3) > 0 THEN CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (WHERE order_quarter = 3), 0) AS DOUBLE) END AS q3, CASE WHEN count(*) FILTER (WHERE order_quarter = 4) > 0 THEN CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))) FILTER (WHERE order_quarter = 4), 0) AS DOUBLE) END AS q4
FROM fact WHERE order_year = 2024 AND region IS NOT NULL AND order_quarter IS NOT NULL GROUP BY region
