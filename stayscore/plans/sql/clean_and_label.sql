SELECT customer_id, total AS total_charges, label
FROM clean_customers
