SELECT
    customer_id,
    total AS total_charges,
    coalesce(total, (SELECT quantile_disc(total, 0.5) FROM clean_customers WHERE is_training))
        AS total_charges_imputed
FROM clean_customers
