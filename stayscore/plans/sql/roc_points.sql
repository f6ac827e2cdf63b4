SELECT
    model_id,
    cutoff,
    tp,
    fp,
    tp / greatest(positives, 1) AS tpr,
    fp / greatest(negatives, 1) AS fpr
FROM cutoff_counts
