-- uses: lines fact
SELECT CAST(CASE grouping(region, sales_rep) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level, region, sales_rep,
       count(*) AS n_lines, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue
FROM fact WHERE region IS NOT NULL AND sales_rep IS NOT NULL GROUP BY ROLLUP (region, sales_rep)
