-- uses: lines fact
WITH g AS (
  SELECT category, count(*) AS n_lines, covar_pop(discount, quantity) AS cv, var_pop(discount) AS vd,
         avg(discount) AS md, avg(quantity) AS mq, corr(discount, quantity) AS r
  FROM fact WHERE category IS NOT NULL AND discount IS NOT NULL AND quantity > 0 GROUP BY ALL
)
SELECT category, n_lines, CASE WHEN vd > 0 THEN cv / vd END AS slope,
       CASE WHEN vd > 0 THEN mq - cv / vd * md END AS intercept, CASE WHEN vd > 0 THEN r * r END AS r2
FROM g
