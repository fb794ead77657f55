-- uses: lines
WITH a AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_day) AS m FROM lines WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
), c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY ALL),
x AS (
  SELECT CAST(c.cohort AS DATE) AS cohort_month,
         CAST((year(a.m) - year(c.cohort)) * 12 + month(a.m) - month(c.cohort) AS INTEGER) AS months_since, count(*) AS active_customers
  FROM a JOIN c USING (customer_id) GROUP BY ALL
), sz AS (SELECT CAST(cohort AS DATE) AS cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT x.cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention
FROM x JOIN sz USING (cohort_month)
