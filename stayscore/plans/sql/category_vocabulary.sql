SELECT feature, category, training_rows, category_index
FROM training_vocabulary
