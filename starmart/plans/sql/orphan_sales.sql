SELECT * FROM (
  SELECT o.*,
    (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL)) AS missing_customer,
    (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)) AS missing_product
  FROM order_feed o
) f WHERE missing_customer OR missing_product
