WITH landed AS (
  SELECT * FROM order_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, product_id, ingested_at
    ORDER BY quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST, customer_id NULLS LAST, order_date NULLS LAST, region NULLS LAST, sales_rep NULLS LAST) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1
    OR quantity IS DISTINCT FROM lag(quantity) OVER w OR unit_price IS DISTINCT FROM lag(unit_price) OVER w
    OR discount IS DISTINCT FROM lag(discount) OVER w OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
    OR order_date IS DISTINCT FROM lag(order_date) OVER w OR region IS DISTINCT FROM lag(region) OVER w
    OR sales_rep IS DISTINCT FROM lag(sales_rep) OVER w AS starts
  FROM landed WINDOW w AS (PARTITION BY order_id, product_id ORDER BY ingested_at)
)
SELECT order_id, product_id, CAST(row_number() OVER v AS INTEGER) AS version, customer_id, order_date, quantity, unit_price, discount, region, sales_rep,
       ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to, lead(ingested_at) OVER v IS NULL AS is_current
FROM marked WHERE starts WINDOW v AS (PARTITION BY order_id, product_id ORDER BY ingested_at)
