WITH ranked AS (
    SELECT
        model_id,
        label,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
        avg(label) OVER (PARTITION BY model_id ORDER BY probability DESC) AS precision_here
    FROM valid_scores
    WINDOW rising AS (PARTITION BY model_id ORDER BY probability)
)
SELECT
    model_id,
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS auc,
    avg(precision_here) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY model_id
