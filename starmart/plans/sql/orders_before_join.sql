-- uses: lines
WITH f AS (SELECT customer_id, min(order_day) AS first_order FROM lines WHERE customer_id IS NOT NULL GROUP BY ALL),
j AS (SELECT customer_id, min(CAST(CASE WHEN regexp_full_match(join_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(join_date AS TIMESTAMP) END AS DATE)) AS join_day FROM customer_master WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, first_order, join_day, CAST(join_day - first_order AS INTEGER) AS days_early
FROM f JOIN j USING (customer_id) WHERE first_order < join_day
