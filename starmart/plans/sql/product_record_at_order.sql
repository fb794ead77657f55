-- uses: lines
WITH active AS (
  SELECT *, CASE WHEN regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(launch_date AS TIMESTAMP) END AS launched
  FROM product_catalog WHERE upper(is_active) = 'TRUE'
),
numbered AS (SELECT *, row_number() OVER () AS line FROM lines)
SELECT order_id, product_id, order_date, quantity, ingested_at, product_name, category, cost_price, list_price, launched AS launch_date
FROM (
  SELECT l.*, a.* EXCLUDE (product_id), row_number() OVER (
    PARTITION BY line ORDER BY launched DESC NULLS LAST, list_price NULLS LAST, cost_price NULLS LAST, product_name NULLS LAST, category NULLS LAST) AS rank
  FROM numbered l LEFT JOIN active a ON l.product_id = a.product_id AND l.order_date IS NOT NULL AND (launched IS NULL OR launched <= l.order_date))
WHERE rank = 1
