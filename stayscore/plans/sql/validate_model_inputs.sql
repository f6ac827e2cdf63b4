SELECT customer_id, 'tenure_missing' AS problem, true AS blocking
FROM clean_customers WHERE tenure IS NULL
UNION
SELECT customer_id, 'monthly_charges_missing', true
FROM clean_customers WHERE monthly IS NULL
UNION
SELECT customer_id, 'total_charges_missing', false
FROM clean_customers WHERE total IS NULL
UNION
SELECT customer_id, 'churn_unclear', false
FROM clean_customers WHERE churn IS NULL OR churn NOT IN ('Yes', 'No')
UNION
SELECT customer_id, 'category_missing', false
FROM customer_values WHERE category IS NULL
