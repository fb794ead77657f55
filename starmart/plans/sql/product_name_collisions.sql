SELECT product_name, category, count(DISTINCT product_id) AS n_ids, list_sort(list(DISTINCT product_id)) AS product_ids
FROM product_catalog WHERE product_name IS NOT NULL AND category IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT product_id) >= 2
