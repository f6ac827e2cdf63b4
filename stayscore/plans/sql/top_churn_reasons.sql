SELECT customer_id, (row_number() OVER by_effect)::INTEGER AS reason_rank, feature, effect
FROM feature_effects
WHERE is_newest AND round(log_odds, 9) > 0 AND round(effect, 9) > 0
WINDOW by_effect AS (PARTITION BY customer_id ORDER BY round(effect, 9) DESC, feature)
QUALIFY reason_rank <= 3
