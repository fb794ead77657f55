WITH r AS (SELECT *, count(*) AS c FROM customer_master WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, CAST(sum(c) AS BIGINT) AS n_records, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM r GROUP BY customer_id HAVING sum(c) >= 2
