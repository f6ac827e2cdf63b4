SELECT
    customer_id,
    CASE WHEN is_usable THEN greatest(tenure * monthly, 18.8) END AS expected_total,
    total AS billed_total,
    total / expected_total AS ratio
FROM clean_customers
