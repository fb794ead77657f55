-- uses: lines
WITH a AS (
  SELECT product_id, max(stock_quantity) AS stock_quantity FROM product_catalog WHERE upper(is_active) = 'TRUE' GROUP BY ALL
), u AS (
  SELECT product_id, sum(quantity) AS u FROM lines
  WHERE order_day >= DATE '2025-10-03' AND order_day < DATE '2026-01-01' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT a.product_id, a.stock_quantity, CAST(coalesce(u.u, 0) AS BIGINT) AS units_90d FROM a LEFT JOIN u USING (product_id)
