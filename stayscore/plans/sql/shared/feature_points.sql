-- What each of the 18 features adds to each scorecard's log-odds, for each usable customer.
SELECT
    cards.scorecard_id,
    cards.scorecard_id = (SELECT max(scorecard_id) FROM scorecards) AS is_newest,
    cards.intercept::DOUBLE AS intercept,
    inputs.customer_id,
    inputs.feature,
    coalesce(sum(terms.weight::DOUBLE * coalesce(amount, cards.total_charges_fill::DOUBLE)), 0)
        AS points
FROM (
    SELECT customer_id, feature, category, false AS is_number, 1::DOUBLE AS amount
    FROM customer_values
    WHERE is_usable
    UNION ALL
    SELECT
        customer_id,
        unnest(['tenure', 'monthly_charges', 'total_charges']),
        NULL,
        true,
        unnest([tenure, monthly, total])
    FROM clean_customers
    WHERE is_usable
) AS inputs
JOIN scorecards AS cards ON true
LEFT JOIN scorecard_terms AS terms
    ON terms.scorecard_id = cards.scorecard_id
    AND terms.feature = inputs.feature
    AND (inputs.is_number OR terms.category = inputs.category)
GROUP BY cards.scorecard_id, cards.intercept, inputs.customer_id, inputs.feature
