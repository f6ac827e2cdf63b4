SELECT
    column_name,
    count(*) - count(value) AS null_values,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blank_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS longest
FROM subscribers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    COLUMNS(* EXCLUDE (customer_id, market_id, tenure, monthly_charges))
))
GROUP BY column_name
