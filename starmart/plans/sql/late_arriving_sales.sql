-- uses: lines
WITH l AS (
  SELECT CAST(date_trunc('month', order_day) AS DATE) AS order_month,
         CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(order_day AS TIMESTAMP))) / 86400000000.0) AS BIGINT) AS lag_days
  FROM lines WHERE order_day IS NOT NULL
)
SELECT order_month, count(*) AS n_lines, count(*) FILTER (WHERE lag_days > 3) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY ALL
