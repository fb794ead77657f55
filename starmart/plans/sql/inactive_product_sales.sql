-- uses: lines
WITH ina AS (
  SELECT product_id FROM product_catalog GROUP BY product_id HAVING NOT bool_or(coalesce(upper(is_active) = 'TRUE', false))
)
SELECT product_id, count(*) AS n_lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS total_revenue
FROM lines WHERE product_id IN (SELECT product_id FROM ina) GROUP BY ALL
