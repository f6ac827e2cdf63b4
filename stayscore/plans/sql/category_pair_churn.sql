WITH placed AS (
    SELECT
        *,
        list_position([
            'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines',
            'internet_service', 'online_security', 'online_backup', 'device_protection',
            'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing',
            'payment_method'
        ], feature) AS place
    FROM customer_values
    WHERE category IS NOT NULL
)
SELECT
    a.feature AS feature_a,
    a.category AS category_a,
    b.feature AS feature_b,
    b.category AS category_b,
    count(*) AS customers,
    sum(a.label)::BIGINT AS churned,
    avg(a.label) AS churn_rate
FROM placed AS a JOIN placed AS b ON a.customer_id = b.customer_id AND a.place < b.place
GROUP BY ALL
