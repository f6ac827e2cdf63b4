WITH placed AS (
    SELECT
        customer_id,
        label,
        row_number() OVER (PARTITION BY label ORDER BY md5('over:' || customer_id), customer_id)
            AS place,
        count(*) OVER (PARTITION BY label) AS own,
        greatest(sum(label) OVER (), sum(1 - label) OVER ())::BIGINT AS larger
    FROM clean_customers
    WHERE is_training
)
SELECT
    customer_id,
    unnest(generate_series(1, larger // own + (place <= larger % own)::INTEGER))::INTEGER
        AS copy_no,
    label
FROM placed
