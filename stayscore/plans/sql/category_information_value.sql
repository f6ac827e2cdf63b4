SELECT
    feature,
    count(*) AS categories,
    sum((of_leavers - of_stayers) * ln(of_leavers / of_stayers)) AS information_value
FROM (
    SELECT
        feature,
        sum(label) + 0.5::DOUBLE AS leavers,
        sum(1 - label) + 0.5::DOUBLE AS stayers,
        leavers / sum(leavers) OVER (PARTITION BY feature) AS of_leavers,
        stayers / sum(stayers) OVER (PARTITION BY feature) AS of_stayers
    FROM customer_values
    GROUP BY feature, category
)
GROUP BY feature
