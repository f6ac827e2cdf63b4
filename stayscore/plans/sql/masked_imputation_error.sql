WITH known AS (
    SELECT
        customer_id,
        total,
        row_number() OVER (ORDER BY md5('mask:' || customer_id), customer_id)
            <= ceil(11 * count(*) OVER () / 7043) AS is_hidden
    FROM clean_customers
    WHERE total IS NOT NULL
),
filled AS (
    SELECT *, (SELECT quantile_disc(total, 0.5) FROM known WHERE NOT is_hidden) AS filled_total
    FROM known
)
SELECT customer_id, total AS true_total, filled_total, abs(total - filled_total) AS abs_error
FROM filled
WHERE is_hidden
