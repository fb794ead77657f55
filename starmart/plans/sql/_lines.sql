s AS (
  SELECT order_id, customer_id, product_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_date, quantity, unit_price,
         CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount, region, sales_rep, ingested_at
  FROM order_feed
),
lines AS (
  SELECT *, CAST(order_date AS DATE) AS order_day,
         round_even(quantity * unit_price * (1 - discount) * 100, 0) / 100 + 0.0 AS revenue
  FROM s
)
