SELECT customer_id, risk, 1 / risk AS sample_weight
FROM clean_customers
WHERE ('0x' || md5('pick:' || customer_id)[:8])::BIGINT / 4294967296 < risk
