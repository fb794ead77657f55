-- uses: lines fact
SELECT segment, country, count(DISTINCT customer_id) AS n_customers, count(*) AS n_lines, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue
FROM fact WHERE segment IS NOT NULL AND country IS NOT NULL GROUP BY ALL
