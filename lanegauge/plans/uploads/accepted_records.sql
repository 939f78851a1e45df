WITH metric_rows AS {{accepted_cells}}
SELECT * REPLACE (upload_id::BIGINT AS upload_id, row_no::BIGINT AS row_no)
FROM {{stored_cells}}
