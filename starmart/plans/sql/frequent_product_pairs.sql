WITH b AS (SELECT DISTINCT order_id, product_id FROM order_feed WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n_a FROM b GROUP BY ALL),
pr AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 20
)
SELECT product_a, product_b, n_orders, n_orders / n_a AS confidence_ab FROM pr JOIN s ON s.product_id = pr.product_a
