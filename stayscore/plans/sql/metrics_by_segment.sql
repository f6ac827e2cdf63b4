SELECT
    model_id,
    feature,
    category,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall
FROM valid_scores
JOIN (SELECT customer_id, feature, category FROM customer_values) USING (customer_id)
GROUP BY model_id, feature, category
