-- Record lines with their fields read as integers and as decimals, and the reason to reject them.
SELECT
    *,
    [
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT) END
        FOR field IN fields
    ] AS integers,
    [
        CASE
            WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE)
        END
        FOR field IN fields
    ] AS decimals,
    CASE
        WHEN len(fields) IS DISTINCT FROM 22 THEN 'malformed'
        WHEN integers[1] IS NULL THEN 'bad_id'
        WHEN try_cast(integers[18] AS INTEGER) IS NULL THEN 'bad_tenure'
        WHEN decimals[19] IS NULL THEN 'bad_monthly_charges'
    END AS reason
FROM line_fields
WHERE line_no > 1
