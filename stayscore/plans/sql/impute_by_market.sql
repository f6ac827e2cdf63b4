WITH by_market AS (
    SELECT market_id, quantile_disc(total, 0.5) AS market_median
    FROM clean_customers
    WHERE is_training
    GROUP BY market_id
)
SELECT
    customer_id,
    market_id,
    coalesce(
        total,
        market_median,
        (SELECT quantile_disc(total, 0.5) FROM clean_customers WHERE is_training)
    ) AS total_charges_imputed,
    CASE
        WHEN total IS NOT NULL THEN 'own'
        WHEN market_median IS NOT NULL THEN 'market'
        ELSE 'overall'
    END AS origin
FROM clean_customers LEFT JOIN by_market USING (market_id)
