-- uses: lines fact
WITH g AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(CAST(revenue AS DECIMAL(38,2))) AS net,
         sum(quantity * list_price) AS lv
  FROM fact WHERE product_id IS NOT NULL AND list_price > 0 AND quantity > 0 AND revenue IS NOT NULL GROUP BY ALL
)
SELECT product_id, units, CAST(net AS DOUBLE) AS net_revenue, lv AS list_value,
       round_even(CAST(net AS DOUBLE) / lv * 100 * 100, 0) / 100 + 0.0 AS realization_pct FROM g
