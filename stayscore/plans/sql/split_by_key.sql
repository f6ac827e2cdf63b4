SELECT customer_id, bucket, CASE WHEN is_training THEN 'train' ELSE 'test' END AS split
FROM clean_customers
