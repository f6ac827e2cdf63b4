SELECT
    territory,
    count(*) AS customers,
    sum(risk) AS expected_leavers,
    sum(monthly) AS monthly_revenue,
    sum(risk * monthly) AS revenue_at_risk
FROM clean_customers LEFT JOIN markets USING (market_id)
WHERE is_usable AND label = 0
GROUP BY territory
