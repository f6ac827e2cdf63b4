SELECT
    feature,
    category,
    count(*) AS updates,
    min(changed_at)::DATE AS first_day,
    max(changed_at)::DATE AS last_day
FROM arriving_values ANTI JOIN customer_values USING (feature, category)
WHERE category IS NOT NULL
GROUP BY feature, category
