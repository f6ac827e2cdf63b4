SELECT customer_id, label, ((row_number() OVER in_hash_order - 1) % 3)::INTEGER AS fold
FROM clean_customers
WHERE is_training
WINDOW in_hash_order AS (PARTITION BY label ORDER BY md5('fold:' || customer_id), customer_id)
