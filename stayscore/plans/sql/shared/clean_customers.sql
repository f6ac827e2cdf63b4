-- Subscribers with their parsed total, label, side of the split and baseline log-odds.
SELECT
    *,
    CASE
        WHEN regexp_full_match(
                total_charges, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'
            )
            AND isfinite(try_cast(total_charges AS DOUBLE))
        THEN try_cast(total_charges AS DOUBLE)
    END AS total,
    CASE WHEN isfinite(monthly_charges) THEN monthly_charges END AS monthly,
    tenure IS NOT NULL AND monthly IS NOT NULL AS is_usable,
    CASE WHEN churn = 'Yes' THEN 1 ELSE 0 END AS label,
    (('0x' || md5('split1234:' || customer_id)[:8])::BIGINT % 100)::INTEGER AS bucket,
    bucket < 80 AS is_training,
    -2 - 0.03::DOUBLE * tenure + 0.01::DOUBLE * monthly
        + CASE WHEN contract = 'Month-to-month' THEN 1 ELSE 0 END AS baseline,
    1 / (1 + exp(-baseline)) AS risk
FROM subscribers
