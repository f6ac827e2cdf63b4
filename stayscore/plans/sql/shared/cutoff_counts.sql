-- The rows flagged at each distinct probability of a model.
SELECT DISTINCT
    model_id,
    probability AS cutoff,
    (sum(label) OVER at_or_above)::BIGINT AS tp,
    (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
    (sum(label) OVER (PARTITION BY model_id))::BIGINT AS positives,
    (sum(1 - label) OVER (PARTITION BY model_id))::BIGINT AS negatives
FROM valid_scores
WINDOW at_or_above AS (PARTITION BY model_id ORDER BY probability DESC)
