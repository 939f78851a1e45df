SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM {{daily_metrics}}
UNION ALL BY NAME
SELECT * EXCLUDE (upload_id, row_no) FROM {{accepted_records}}
