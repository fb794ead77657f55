-- uses: lines
WITH keyed AS (
  SELECT l.*, CAST(date_trunc('month', order_day) AS DATE) AS m, epoch_us(ingested_at) AS at_us
  FROM lines l WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
months AS (SELECT DISTINCT m, epoch_us(CAST(m + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP)) AS close_us FROM keyed WHERE m IS NOT NULL),
latest AS (
  SELECT order_id, product_id, m, coalesce(revenue, 0) AS revenue FROM keyed
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY at_us DESC, quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, region NULLS LAST, sales_rep NULLS LAST) = 1
),
at_close AS (
  SELECT months.m AS close_m, k.m, coalesce(revenue, 0) AS revenue FROM months JOIN keyed k ON k.at_us < months.close_us
  QUALIFY row_number() OVER (PARTITION BY months.m, order_id, product_id ORDER BY at_us DESC, quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, region NULLS LAST, sales_rep NULLS LAST) = 1
),
firsts AS (SELECT order_id, product_id, min(at_us) AS first_us FROM keyed GROUP BY ALL),
closed AS (SELECT m, sum(CAST(revenue AS DECIMAL(38, 2))) AS v FROM at_close WHERE m = close_m GROUP BY m),
now AS (
  SELECT m, sum(CAST(revenue AS DECIMAL(38, 2))) AS v, coalesce(sum(CAST(revenue AS DECIMAL(38, 2))) FILTER (first_us >= close_us), 0) AS late
  FROM latest JOIN firsts USING (order_id, product_id) JOIN months USING (m) GROUP BY m
)
SELECT m AS order_month, CAST(coalesce(closed.v, 0) AS DOUBLE) AS closed_revenue, CAST(coalesce(late, 0) AS DOUBLE) AS late_revenue,
       CAST(coalesce(now.v, 0) - coalesce(closed.v, 0) - coalesce(late, 0) AS DOUBLE) AS corrected_revenue, CAST(coalesce(now.v, 0) AS DOUBLE) AS current_revenue
FROM closed FULL JOIN now USING (m)
