WITH percentages AS (
    SELECT
        *,
        [
            printf('%.2f%%', round_even(10000 * part[1] / greatest(part[2], 1), 0) / 100)
            FOR part IN [
                [tp + tn, tp + tn + fp + fn], [tp, tp + fp], [tp, tp + fn],
                [2 * tp, 2 * tp + fp + fn]
            ]
        ] AS shown
    FROM model_counts
)
SELECT
    model_id,
    unnest(range(1, 10))::INTEGER AS line_no,
    unnest([
        'True Positives (TP) : ' || tp,
        'True Negatives (TN) : ' || tn,
        'False Positives (FP): ' || fp,
        'False Negatives (FN): ' || fn,
        repeat('-', 25),
        'Accuracy : ' || shown[1],
        'Precision: ' || shown[2],
        'Recall   : ' || shown[3],
        'F1 Score : ' || shown[4]
    ]) AS line_text
FROM percentages
