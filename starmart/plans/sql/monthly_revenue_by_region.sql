-- uses: lines fact
SELECT region, order_year, order_month, count(*) AS n_lines, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue, CAST(coalesce(sum(CAST(gross_profit AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_profit
FROM fact WHERE region IS NOT NULL AND order_year IS NOT NULL AND order_month IS NOT NULL
GROUP BY ALL
