SELECT
    *,
    product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure_month) AS retained
FROM (
    SELECT
        months.contract,
        tenure_month,
        count(*) FILTER (label = 1 AND tenure = tenure_month) AS churned,
        count(*) AS at_risk
    FROM (
        SELECT DISTINCT contract, least(tenure, 120) AS tenure_month
        FROM subscribers
        WHERE tenure >= 0
    ) AS months
    JOIN clean_customers AS customers
        ON customers.contract IS NOT DISTINCT FROM months.contract AND tenure >= tenure_month
    GROUP BY months.contract, tenure_month
)
