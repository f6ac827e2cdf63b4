SELECT
    model_id,
    unnest([1, 1, 0, 0]) AS label,
    unnest([1, 0, 1, 0]) AS prediction,
    unnest([tp, fn, fp, tn]) AS scores,
    scores / greatest(CASE WHEN label = 1 THEN tp + fn ELSE fp + tn END, 1) AS share_of_label
FROM model_counts
