SELECT DISTINCT
    score_id,
    model_id,
    customer_id,
    scored_at,
    probability,
    CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS label,
    (probability > 0.5)::INTEGER AS prediction
FROM score_log
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
