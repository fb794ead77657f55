WITH RECURSIVE ids AS (SELECT DISTINCT customer_id, CASE WHEN trim(lower(email)) <> '' THEN trim(lower(email)) END AS e FROM customer_master WHERE customer_id IS NOT NULL),
walk AS (
  SELECT customer_id AS a, customer_id AS b FROM ids
  UNION
  SELECT walk.a, y.customer_id FROM walk JOIN ids x ON x.customer_id = walk.b JOIN ids y ON x.e = y.e
),
grp AS (SELECT a AS customer_id, min(b) AS group_id FROM walk GROUP BY a),
r AS (SELECT grp.group_id, d.* FROM (SELECT DISTINCT * FROM customer_master WHERE customer_id IS NOT NULL) d JOIN grp USING (customer_id)),
n AS (SELECT group_id, count(DISTINCT customer_id) AS n_ids, count(*) AS n_records FROM r GROUP BY group_id),
customer_name_ AS (SELECT group_id, customer_name FROM r WHERE customer_name IS NOT NULL GROUP BY group_id, customer_name QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, customer_name) = 1),
email_ AS (SELECT group_id, email FROM r WHERE email IS NOT NULL GROUP BY group_id, email QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, email) = 1),
phone_ AS (SELECT group_id, phone FROM r WHERE phone IS NOT NULL GROUP BY group_id, phone QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, phone) = 1),
city_ AS (SELECT group_id, city FROM r WHERE city IS NOT NULL GROUP BY group_id, city QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, city) = 1),
state_ AS (SELECT group_id, state FROM r WHERE state IS NOT NULL GROUP BY group_id, state QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, state) = 1),
country_ AS (SELECT group_id, country FROM r WHERE country IS NOT NULL GROUP BY group_id, country QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, country) = 1),
segment_ AS (SELECT group_id, segment FROM r WHERE segment IS NOT NULL GROUP BY group_id, segment QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, segment) = 1),
join_date_ AS (SELECT group_id, join_date FROM r WHERE join_date IS NOT NULL GROUP BY group_id, join_date QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, join_date) = 1),
credit_limit_ AS (SELECT group_id, credit_limit FROM r WHERE credit_limit IS NOT NULL GROUP BY group_id, credit_limit QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, credit_limit) = 1)
SELECT group_id, n_ids, n_records, customer_name, email, phone, city, state, country, segment, join_date, credit_limit
FROM n LEFT JOIN customer_name_ USING (group_id) LEFT JOIN email_ USING (group_id) LEFT JOIN phone_ USING (group_id) LEFT JOIN city_ USING (group_id)
  LEFT JOIN state_ USING (group_id) LEFT JOIN country_ USING (group_id) LEFT JOIN segment_ USING (group_id) LEFT JOIN join_date_ USING (group_id) LEFT JOIN credit_limit_ USING (group_id)
