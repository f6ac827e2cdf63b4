SELECT customer_id, risk, (round(baseline, 9) > 0)::INTEGER AS prediction
FROM clean_customers
