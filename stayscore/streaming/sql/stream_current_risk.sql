SELECT
    customer_id,
    update_id,
    CASE WHEN isfinite(monthly_charges) THEN 1 / (1 + exp(
        2 + 0.03::DOUBLE * tenure - 0.01 * monthly_charges
        - CASE WHEN contract = 'Month-to-month' THEN 1 ELSE 0 END
    )) END AS risk
FROM deciding_updates
WHERE change_kind <> 'delete'
