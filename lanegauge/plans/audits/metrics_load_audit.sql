WITH cells AS (
    SELECT kept, column_name, regexp_replace(cell, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS bare
    FROM (
        SELECT *, regexp_full_match(reporting_date, '[\pZ\t-\r\x85]*[0-9]{8}[\pZ\t-\r\x85]*')
            AS kept
        FROM {{stored_cells}}
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (kept))))
)
SELECT column_name,
    CASE WHEN kept IS NOT TRUE THEN if(column_name = 'reporting_date', 'dropped', NULL)
         WHEN bare IS NULL THEN 'missing'
         WHEN column_name IN ('reporting_date', 'destination_city', 'seller_type') THEN NULL
         WHEN column_name = 'payment_type' THEN if(upper(bare) IN ('COD', 'PREPAID'), NULL,
             'unknown')
         WHEN NOT regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             OR isfinite(try_cast(bare AS DOUBLE)) IS NOT TRUE THEN 'unparseable'
         WHEN try_cast(bare AS DOUBLE) < 0 THEN 'negative' END AS issue,
    count(*) AS row_count
FROM cells
WHERE issue IS NOT NULL
GROUP BY ALL
