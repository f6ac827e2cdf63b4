SELECT
    label,
    feature,
    count(value) AS known,
    count(*) - count(value) AS missing,
    min(value) AS lowest,
    max(value) AS highest,
    avg(value) AS mean,
    stddev_samp(value) AS stddev,
    quantile_disc(value, 0.5) AS lower_median
FROM (
    SELECT
        label,
        unnest(['tenure', 'monthly_charges', 'total_charges']) AS feature,
        unnest([tenure, monthly, total]) AS value
    FROM clean_customers
)
GROUP BY label, feature
