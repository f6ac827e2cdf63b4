SELECT *
FROM (
    SELECT
        customer_id,
        feature,
        coalesce(category_index, size, 0)::INTEGER AS number
    FROM customer_values
    LEFT JOIN training_vocabulary USING (feature, category)
    LEFT JOIN (SELECT feature, count(*) AS size FROM training_vocabulary GROUP BY feature)
        USING (feature)
) PIVOT (any_value(number) AS "index" FOR feature IN (
    gender, partner, dependents, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies, contract, paperless_billing, payment_method
))
