SELECT
    customer_id,
    tenure,
    CASE WHEN tenure >= 48 THEN 2 WHEN tenure >= 12 THEN 1 WHEN tenure >= 0 THEN 0 END
        AS band_index,
    ['new', 'mid', 'long'][band_index + 1] AS band
FROM subscribers
