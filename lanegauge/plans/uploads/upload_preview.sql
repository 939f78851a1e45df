SELECT * FROM {{accepted_records}} WHERE row_no <= 100
