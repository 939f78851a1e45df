SELECT * FROM {{metrics_load}}
WHERE reporting_date BETWEEN '20231216' AND '20240114'
