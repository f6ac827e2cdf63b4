SELECT *
FROM (
    SELECT
        customer_id,
        log_odds - sum(effect) OVER (PARTITION BY customer_id) AS base_value,
        feature,
        CASE WHEN abs(effect) > 1e-9 THEN effect ELSE 0 END AS shown
    FROM feature_effects
    WHERE is_newest
) PIVOT (any_value(shown) AS effect FOR feature IN (
    gender, partner, dependents, phone_service, multiple_lines, internet_service,
    online_security, online_backup, device_protection, tech_support, streaming_tv,
    streaming_movies, contract, paperless_billing, payment_method,
    tenure, monthly_charges, total_charges
))
