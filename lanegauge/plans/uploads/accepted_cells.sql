-- The records of the accepted uploads, shaped like stored rows: every column is text.
WITH cells AS MATERIALIZED {{upload_cells}},
places AS (
    SELECT upload_id, lower(cell) AS name, min(column_no) AS column_no
    FROM cells
    WHERE row_no = 0 AND cell IN {{expected_names}}
        AND upload_id IN (SELECT upload_id FROM {{upload_validation}} WHERE status = 'accepted')
    GROUP BY ALL
)
SELECT * FROM (
    SELECT upload_id::VARCHAR AS upload_id, row_no::VARCHAR AS row_no, name, cell
    FROM cells LEFT JOIN places USING (upload_id, column_no)
    WHERE cells.row_no > 0 AND cells.upload_id IN (SELECT upload_id FROM places)
) PIVOT (max(cell) FOR name IN (
    'reporting_date', 'destination_city', 'seller_type', 'payment_type', 'phin', 'conv_num',
    'zero_attempt_num', 'fm_created', 'fm_picked', 'fm_d0_picked', 'dhin', 'd0_ofd',
    'first_attempt_delivered', 'fac_deno', 'total_delivered_attempts', 'total_attempts',
    'rfr_num', 'rfr_deno', 'breach_num', 'breach_den', 'breach_plus1_num'
))
