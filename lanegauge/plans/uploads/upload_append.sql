SELECT * FROM {{stored_cells}}
UNION ALL
SELECT * EXCLUDE (upload_id, row_no) FROM {{accepted_records}}
