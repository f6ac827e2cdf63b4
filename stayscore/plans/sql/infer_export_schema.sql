WITH cells AS (
    SELECT
        file_id,
        line_no,
        line_text,
        generate_subscripts(fields, 1)::INTEGER AS ordinal,
        unnest(fields) AS field
    FROM line_fields
    WHERE line_text <> ''
),
fits AS (
    SELECT
        *,
        regexp_full_match(field, '[+-]?[0-9]+') AS is_whole,
        is_whole AND try_cast(field AS INTEGER) IS NOT NULL AS fits_int,
        is_whole AND try_cast(field AS BIGINT) IS NOT NULL AS fits_bigint,
        field = 'NaN' OR (
            regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        ) AS fits_double
    FROM cells
    WHERE line_no > 1 AND field <> ''
)
SELECT
    headers.file_id,
    headers.ordinal,
    headers.field AS column_name,
    CASE
        WHEN bool_and(fits_int) THEN 'int'
        WHEN bool_and(fits_bigint) THEN 'bigint'
        WHEN bool_and(fits_double) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells AS headers
LEFT JOIN fits
    ON fits.file_id = headers.file_id
    AND fits.ordinal = headers.ordinal
    AND fits.line_text <> headers.line_text
WHERE headers.line_no = 1
GROUP BY ALL
