SELECT
    feature,
    category,
    count(*) AS customers,
    sum(label)::BIGINT AS churned,
    avg(label) AS churn_rate
FROM customer_values
GROUP BY feature, category
