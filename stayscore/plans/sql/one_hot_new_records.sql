SELECT
    update_id,
    feature,
    coalesce(size, 0)::INTEGER AS vector_size,
    category_index AS hot_slot
FROM arriving_values
LEFT JOIN training_vocabulary USING (feature, category)
LEFT JOIN (SELECT feature, count(*) AS size FROM training_vocabulary GROUP BY feature)
    USING (feature)
