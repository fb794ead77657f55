-- uses: lines fact
SELECT s.*, c.* EXCLUDE (c_key) FROM s LEFT JOIN c ON s.customer_id IS NOT DISTINCT FROM c.c_key
