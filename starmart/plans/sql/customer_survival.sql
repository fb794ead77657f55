WITH spans AS (
  SELECT account_id, min(order_date) AS first_day, max(order_date) AS last_day
  FROM account_orders WHERE order_date < DATE '2026-01-01' GROUP BY account_id),
durations AS (
  SELECT segment, last_day < DATE '2026-01-01' - 180 AS has_left,
         CASE WHEN has_left THEN last_day ELSE DATE '2026-01-01' END - first_day AS days
  FROM trade_accounts JOIN spans USING (account_id) WHERE segment IS NOT NULL),
leaving AS (SELECT segment, days, count(*) AS n_left FROM durations WHERE has_left GROUP BY ALL),
risk AS (
  SELECT l.segment, l.days, count(*) AS n_at_risk, any_value(l.n_left) AS n_left
  FROM leaving l JOIN durations d ON d.segment = l.segment AND d.days >= l.days GROUP BY ALL)
SELECT segment, CAST(days AS INT) AS days, n_at_risk, n_left,
       product(1 - n_left / n_at_risk) OVER (PARTITION BY segment ORDER BY days) AS survival
FROM risk
