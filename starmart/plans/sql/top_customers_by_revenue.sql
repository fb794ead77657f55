-- uses: lines
WITH r AS (
  SELECT customer_id, coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS rev FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
), t AS (SELECT CAST(sum(CAST(revenue AS DECIMAL(38,2))) AS DOUBLE) AS total FROM lines WHERE customer_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (ORDER BY rev DESC, customer_id ASC) AS rk FROM r)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, CAST(rev AS DOUBLE) AS total_revenue,
       round_even(CAST(rev AS DOUBLE) / total * 100 * 100, 0) / 100 + 0.0 AS share_pct
FROM k, t WHERE rk <= 100
