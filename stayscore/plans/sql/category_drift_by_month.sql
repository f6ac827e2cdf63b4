WITH months AS (
    SELECT
        date_trunc('month', changed_at)::DATE AS month_start,
        count(DISTINCT update_id) AS updates
    FROM arriving_values
    GROUP BY ALL
),
signed_shares AS (
    SELECT month_start, updates, feature, category, count(*) / updates AS share
    FROM arriving_values JOIN months ON date_trunc('month', changed_at) = month_start
    GROUP BY month_start, updates, feature, category
    UNION ALL
    SELECT month_start, updates, feature, category, -count(*) / (SELECT count(*) FROM subscribers)
    FROM customer_values JOIN months ON true
    GROUP BY month_start, updates, feature, category
)
SELECT month_start, feature, updates, sum(difference) / 2 AS distance
FROM (
    SELECT month_start, updates, feature, category, abs(sum(share)) AS difference
    FROM signed_shares
    GROUP BY ALL
)
GROUP BY ALL
