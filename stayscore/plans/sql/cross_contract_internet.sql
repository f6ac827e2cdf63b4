WITH pairs AS (
    SELECT
        contract,
        internet_service,
        row_number() OVER (ORDER BY count(*) DESC, contract, internet_service) - 1 AS number
    FROM clean_customers
    WHERE is_training AND contract IS NOT NULL AND internet_service IS NOT NULL
    GROUP BY contract, internet_service
)
SELECT
    customer_id,
    contract,
    internet_service,
    coalesce(number, (SELECT count(*) FROM pairs))::INTEGER AS cross_index
FROM subscribers LEFT JOIN pairs USING (contract, internet_service)
