SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount, region, sales_rep, ingested_at, count(*) AS copies
FROM order_feed GROUP BY ALL HAVING count(*) > 1
