-- uses: lines
WITH d AS (SELECT DISTINCT customer_id, order_day FROM lines WHERE customer_id IS NOT NULL AND order_day IS NOT NULL),
g AS (SELECT customer_id, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_day) AS gap FROM d)
SELECT customer_id, count(*) AS n_gaps, round_even(sum(gap) * 100.0 / count(*), 0) / 100 + 0.0 AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY ALL
