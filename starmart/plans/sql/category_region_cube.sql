-- uses: lines fact
SELECT CAST(grouping(category, region) AS INTEGER) AS grouping_id, category, region, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue, CAST(coalesce(sum(CAST(gross_profit AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_profit
FROM fact WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY CUBE (category, region)
