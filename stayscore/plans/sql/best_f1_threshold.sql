SELECT model_id, cutoff, tp, fp, positives - tp AS fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM cutoff_counts
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, cutoff DESC) = 1
