-- uses: fact
WITH clean AS (
  SELECT revenue FROM lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY ingested_at DESC, quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, region NULLS LAST, sales_rep NULLS LAST) = 1
),
a AS (SELECT count(*) AS n, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS v FROM clean),
b AS (SELECT count(*) AS n, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS v FROM lines WHERE order_id IS NULL OR product_id IS NULL),
l AS (SELECT count(*) AS n, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS v FROM lines),
f AS (SELECT count(*) AS n, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS v FROM fact),
covered AS (
  SELECT 'summary_by_region' AS s, count(*) AS n, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) AS v FROM fact WHERE region IS NOT NULL AND order_year IS NOT NULL AND order_quarter IS NOT NULL
  UNION ALL SELECT 'summary_by_product', count(*), coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) FROM fact WHERE product_name IS NOT NULL AND category IS NOT NULL
  UNION ALL SELECT 'summary_by_rep', count(*), coalesce(sum(CAST(revenue AS DECIMAL(38, 2))), 0) FROM fact WHERE sales_rep IS NOT NULL AND region IS NOT NULL
)
SELECT s AS summary_name, CAST(step AS INTEGER) AS step, CAST(n_lines AS BIGINT) AS n_lines, CAST(v AS DOUBLE) AS revenue FROM (
  SELECT s, 1 AS step, a.n AS n_lines, a.v AS v FROM covered, a
  UNION ALL SELECT s, 2, b.n, b.v FROM covered, b
  UNION ALL SELECT s, 3, l.n - a.n - b.n, l.v - a.v - b.v FROM covered, a, b, l
  UNION ALL SELECT s, 4, f.n - l.n, f.v - l.v FROM covered, f, l
  UNION ALL SELECT s, 5, covered.n - f.n, covered.v - f.v FROM covered, f
  UNION ALL SELECT s, 6, n, v FROM covered
)
