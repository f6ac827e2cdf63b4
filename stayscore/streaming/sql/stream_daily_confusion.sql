SELECT
    model_id,
    scored_at::DATE AS scored_on,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM valid_scores
GROUP BY model_id, scored_on
