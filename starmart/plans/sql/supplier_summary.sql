-- uses: lines fact
SELECT supplier, count(DISTINCT product_id) AS n_products, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue, CAST(coalesce(sum(CAST(cost AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_cost, CAST(coalesce(sum(CAST(gross_profit AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_profit
FROM fact WHERE supplier IS NOT NULL GROUP BY ALL
