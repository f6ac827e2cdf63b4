SELECT customer_id, market_id, (row_number() OVER by_risk)::INTEGER AS call_rank, risk
FROM clean_customers
WHERE is_usable AND label = 0
WINDOW by_risk AS (PARTITION BY market_id ORDER BY round(baseline, 9) DESC, customer_id)
QUALIFY call_rank <= 50
