c AS (
  SELECT customer_id AS c_key, customer_name, email, phone, city, state, country, segment,
         CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(join_date AS TIMESTAMP) END AS join_date, credit_limit
  FROM customer_master
),
p AS (
  SELECT product_id AS p_key, product_name, category, subcategory, cost_price, list_price, stock_quantity, supplier,
         CASE WHEN regexp_full_match(launch_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(launch_date AS TIMESTAMP) END AS launch_date, is_active
  FROM product_catalog WHERE upper(is_active) = 'TRUE'
),
j AS (
  SELECT s.*, c.* EXCLUDE (c_key), p.* EXCLUDE (p_key),
         s.quantity * s.unit_price * (1 - s.discount) AS rev_raw,
         s.quantity * p.cost_price AS cost_raw
  FROM s LEFT JOIN c ON s.customer_id IS NOT DISTINCT FROM c.c_key
         LEFT JOIN p ON s.product_id IS NOT DISTINCT FROM p.p_key
),
fact AS (
  SELECT j.* EXCLUDE (rev_raw, cost_raw),
         round_even(rev_raw * 100, 0) / 100 + 0.0 AS revenue,
         round_even(cost_raw * 100, 0) / 100 + 0.0 AS cost,
         round_even((rev_raw - cost_raw) * 100, 0) / 100 + 0.0 AS gross_profit,
         CASE WHEN rev_raw <> 0 THEN round_even((rev_raw - cost_raw) / rev_raw * 100 * 100, 0) / 100 + 0.0 END AS profit_margin_pct,
         coalesce(discount > 0.25, false) AS high_discount,
         CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(month(order_date) AS INTEGER) AS order_month,
         strftime(order_date, '%B') AS order_month_name,
         CAST(quarter(order_date) AS INTEGER) AS order_quarter
  FROM j
)
