WITH placed AS (
    SELECT
        model_id,
        label,
        row_number() OVER (PARTITION BY model_id ORDER BY probability DESC, score_id) - 1 AS place,
        count(*) OVER (PARTITION BY model_id) AS all_scores,
        greatest(sum(label) OVER (PARTITION BY model_id), 1) AS all_positives,
        (1 + 10 * place // all_scores)::INTEGER AS decile
    FROM valid_scores
)
SELECT
    model_id,
    decile,
    count(*) AS scores,
    sum(label)::BIGINT AS positives,
    avg(label) * all_scores / all_positives AS lift,
    sum(sum(label)) OVER (PARTITION BY model_id ORDER BY decile) / all_positives AS captured
FROM placed
GROUP BY model_id, decile, all_scores, all_positives
