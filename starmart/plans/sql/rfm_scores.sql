-- uses: lines
WITH st AS (
  SELECT customer_id, count(DISTINCT order_id) AS frequency, max(order_day) AS last_order, CAST(coalesce(sum(CAST(revenue AS DECIMAL(38,2))), 0) AS DOUBLE) AS monetary
  FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL
), b AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - last_order AS INTEGER) AS recency_days, frequency, monetary FROM st WHERE last_order IS NOT NULL
), n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.recency_days > b.recency_days) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.frequency < b.frequency) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM b b2 WHERE b2.monetary < b.monetary) / n) AS INTEGER) AS m_score
FROM b, n
