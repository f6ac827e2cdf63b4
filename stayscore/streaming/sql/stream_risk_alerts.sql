SELECT
    score_id,
    model_id,
    customer_id,
    lag(probability) OVER (PARTITION BY model_id, customer_id ORDER BY scored_at, score_id)
        AS previous_probability,
    probability
FROM valid_scores
WHERE customer_id IS NOT NULL
QUALIFY probability > 0.5 AND previous_probability <= 0.5
