SELECT * FROM product_catalog WHERE upper(is_active) = 'TRUE'
