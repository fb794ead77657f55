SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount, region, sales_rep, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY ingested_at DESC, quantity ASC NULLS LAST,
    unit_price ASC NULLS LAST, discount ASC NULLS LAST, customer_id ASC NULLS LAST, order_date ASC NULLS LAST,
    region ASC NULLS LAST, sales_rep ASC NULLS LAST) AS rn
  FROM order_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL
) WHERE rn = 1
