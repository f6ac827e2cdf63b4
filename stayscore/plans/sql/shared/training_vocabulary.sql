SELECT
    feature,
    category,
    count(*) AS training_rows,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INTEGER
        AS category_index
FROM customer_values
WHERE is_training AND category IS NOT NULL
GROUP BY feature, category
