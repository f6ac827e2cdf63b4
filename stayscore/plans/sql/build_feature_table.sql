WITH indicators AS (
    SELECT
        feature,
        category,
        row_number() OVER (
            ORDER BY
                list_position([
                    'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines',
                    'internet_service', 'online_security', 'online_backup', 'device_protection',
                    'tech_support', 'streaming_tv', 'streaming_movies', 'contract',
                    'paperless_billing', 'payment_method'
                ], feature),
                count(*) DESC,
                category
        ) - 1 AS slot
    FROM customer_values
    WHERE is_usable AND is_training AND category IS NOT NULL
    GROUP BY feature, category
),
fill AS (
    SELECT quantile_disc(total, 0.5) FROM clean_customers WHERE is_usable AND is_training
),
entries AS (
    SELECT customer_id, slot, 1::DOUBLE AS value
    FROM customer_values JOIN indicators USING (feature, category)
    UNION ALL
    SELECT
        customer_id,
        (SELECT count(*) FROM indicators) + unnest([0, 1, 2]),
        unnest([tenure, monthly, coalesce(total, (SELECT * FROM fill))])
    FROM clean_customers
)
SELECT
    customer_id,
    CASE WHEN is_training THEN 'train' ELSE 'test' END AS split,
    label,
    slot::INTEGER AS slot,
    value
FROM entries JOIN clean_customers USING (customer_id)
WHERE is_usable AND value <> 0
