SELECT
    model_id,
    metric,
    coalesce(share, 0) AS value,
    coalesce(centre - reach, 0) AS low,
    coalesce(centre + reach, 1) AS high
FROM (
    SELECT
        *,
        1.959963984540054::DOUBLE AS z,
        hits / n AS share,
        (share + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(share * (1 - share) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS reach
    FROM (
        SELECT
            model_id,
            unnest(['Accuracy', 'Precision', 'Recall']) AS metric,
            unnest([tp + tn, tp, tp]) AS hits,
            nullif(unnest([tp + fp + fn + tn, tp + fp, tp + fn]), 0)::DOUBLE AS n
        FROM model_counts
    )
)
