SELECT
    customer_id,
    ('0x' || md5('group:' || customer_id)[:8])::BIGINT / 4294967296 AS draw,
    CASE WHEN draw < 0.55 THEN 'A' WHEN draw < 0.76 THEN 'B' ELSE 'C' END AS offer_group,
    (1 + 72 * ('0x' || md5('wave:' || customer_id)[:8])::BIGINT // 4294967296)::INTEGER AS wave
FROM subscribers
