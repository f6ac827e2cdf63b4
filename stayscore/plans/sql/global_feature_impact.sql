SELECT
    scorecard_id,
    feature,
    coalesce(avg(abs(effect)), 0) AS mean_abs_effect,
    row_number() OVER (
        PARTITION BY scorecard_id ORDER BY round(mean_abs_effect, 9) DESC, feature
    )::INTEGER AS impact_rank
FROM (
    SELECT
        scorecard_id,
        unnest([
            'gender', 'partner', 'dependents', 'phone_service', 'multiple_lines',
            'internet_service', 'online_security', 'online_backup', 'device_protection',
            'tech_support', 'streaming_tv', 'streaming_movies', 'contract', 'paperless_billing',
            'payment_method', 'tenure', 'monthly_charges', 'total_charges'
        ]) AS feature
    FROM scorecards
)
LEFT JOIN feature_effects USING (scorecard_id, feature)
GROUP BY scorecard_id, feature
