SELECT customer_id, label
FROM clean_customers
WHERE is_training
QUALIFY row_number() OVER (PARTITION BY label ORDER BY md5('under:' || customer_id), customer_id)
    <= least(sum(label) OVER (), sum(1 - label) OVER ())
