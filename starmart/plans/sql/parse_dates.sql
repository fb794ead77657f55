SELECT order_id, customer_id, product_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_date, quantity, unit_price, discount, region, sales_rep, ingested_at
FROM order_feed
