SELECT subscribers.* REPLACE (clean_customers.total AS total_charges)
FROM subscribers JOIN clean_customers USING (customer_id)
ORDER BY customer_id
LIMIT 5
