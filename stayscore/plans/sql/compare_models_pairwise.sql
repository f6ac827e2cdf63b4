WITH latest AS (
    SELECT model_id, customer_id, prediction, prediction = label AS is_right
    FROM valid_scores
    QUALIFY row_number() OVER (
        PARTITION BY model_id, customer_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
SELECT
    a.model_id AS model_a,
    b.model_id AS model_b,
    count(*) AS customers,
    count(*) FILTER (a.prediction <> b.prediction) AS disagreements,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
FROM latest AS a JOIN latest AS b ON a.customer_id = b.customer_id AND a.model_id < b.model_id
GROUP BY ALL
