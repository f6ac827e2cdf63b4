SELECT
    *,
    points - avg(points) OVER (PARTITION BY scorecard_id, feature) AS effect,
    intercept + sum(points) OVER (PARTITION BY scorecard_id, customer_id) AS log_odds
FROM feature_points
