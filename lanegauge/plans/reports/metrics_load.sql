-- Columns named upload_id or row_no, which the records of uploads have, pass through as numbers.
WITH dated AS (
    SELECT * FROM {{stored_cells}}
    WHERE regexp_full_match(reporting_date, '[\pZ\t-\r\x85]*[0-9]{8}[\pZ\t-\r\x85]*')
),
parsed AS (
    SELECT regexp_extract(reporting_date, '[0-9]+') AS reporting_date,
        destination_city, seller_type, payment_type,
        try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (reporting_date, destination_city, seller_type, payment_type)),
            '^[\pZ\t-\r\x85]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DOUBLE)
    FROM dated
)
SELECT reporting_date, destination_city, seller_type, payment_type,
    coalesce(list_filter(
        [COLUMNS(* EXCLUDE (reporting_date, destination_city, seller_type, payment_type))],
        lambda x: isfinite(x)
    )[1], 0),
    CASE upper(regexp_replace(payment_type, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
        WHEN 'COD' THEN 'COD' WHEN 'PREPAID' THEN 'Prepaid' END AS payment_norm
FROM parsed
