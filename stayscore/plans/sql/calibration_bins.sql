SELECT
    model_id,
    least(floor(10 * probability), 9)::INTEGER AS bin_no,
    count(*) AS scores,
    avg(probability) AS mean_probability,
    avg(label) AS churn_rate,
    avg((probability - label) ** 2) AS brier
FROM valid_scores
GROUP BY ALL
