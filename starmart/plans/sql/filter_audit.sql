SELECT count(*) AS n_before, count(*) FILTER (WHERE upper(is_active) = 'TRUE') AS n_kept,
       count(*) - count(*) FILTER (WHERE upper(is_active) = 'TRUE') AS n_dropped
FROM product_catalog
