SELECT model_id, ordinal::INTEGER AS ordinal, metric, coalesce(value, 0) AS value
FROM (
    SELECT
        model_id,
        unnest(range(1, 9)) AS ordinal,
        unnest(['Accuracy', 'Precision', 'Recall', 'F1 Score', 'TP', 'TN', 'FP', 'FN']) AS metric,
        unnest([
            (tp + tn) / (tp + tn + fp + fn),
            tp / nullif(tp + fp, 0),
            tp / nullif(tp + fn, 0),
            2 * tp / nullif(2 * tp + fp + fn, 0),
            tp, tn, fp, fn
        ]) AS value
    FROM model_registry LEFT JOIN model_counts USING (model_id)
)
