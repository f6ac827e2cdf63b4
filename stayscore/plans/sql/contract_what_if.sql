WITH offers AS (
    SELECT
        scorecard_id,
        customer_id,
        log_odds,
        points,
        unnest(['Month-to-month', 'One year', 'Two year']) AS offered_contract
    FROM feature_effects
    WHERE is_newest AND feature = 'contract'
)
SELECT
    customer_id,
    offered_contract,
    1 / (1 + exp(-log_odds)) AS current_probability,
    1 / (1 + exp(-(log_odds - points + coalesce(terms.weight::DOUBLE, 0)))) AS offered_probability
FROM offers
JOIN subscribers USING (customer_id)
LEFT JOIN scorecard_terms AS terms
    ON terms.scorecard_id = offers.scorecard_id
    AND terms.feature = 'contract'
    AND terms.category = offered_contract
WHERE offered_contract IS DISTINCT FROM contract
