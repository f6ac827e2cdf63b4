SELECT
    scorecard_id,
    customer_id,
    1 / (1 + exp(-intercept - sum(points))) AS probability,
    (round(intercept + sum(points), 9) > 0)::INTEGER AS prediction
FROM feature_points
GROUP BY scorecard_id, customer_id, intercept
