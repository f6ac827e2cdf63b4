SELECT
    months.range::INTEGER AS tenure_month,
    count(label) AS customers,
    coalesce(sum(label), 0)::BIGINT AS churned,
    coalesce(avg(label), 0) AS churn_rate
FROM range(121) AS months
LEFT JOIN clean_customers ON tenure >= 0 AND least(tenure, 120) = months.range
GROUP BY months.range
