SELECT
    model_id,
    threshold_pct,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (
    SELECT
        model_id,
        label,
        unnest(range(101))::INTEGER AS threshold_pct,
        (probability > threshold_pct::DOUBLE / 100)::INTEGER AS prediction
    FROM valid_scores
)
GROUP BY model_id, threshold_pct
