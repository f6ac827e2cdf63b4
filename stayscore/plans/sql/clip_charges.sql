SELECT
    customer_id,
    CASE WHEN NOT isnan(monthly_charges) THEN least(greatest(monthly_charges, 18.25), 118.75) END
        AS monthly_clipped,
    CASE WHEN total IS NOT NULL THEN greatest(total, 18.8) END AS total_clipped,
    coalesce(
        total < 18.8
        OR (NOT isnan(monthly_charges) AND monthly_charges NOT BETWEEN 18.25 AND 118.75),
        false
    ) AS clipped
FROM clean_customers
