-- One row per customer and category column.
SELECT customer_id, label, is_training, is_usable, feature, category
FROM clean_customers UNPIVOT INCLUDE NULLS (category FOR feature IN (
    gender, partner, dependents, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies, contract, paperless_billing, payment_method
))
