-- The cleaned rows whose date is a real day.
SELECT *, try_strptime(reporting_date, '%Y%m%d')::DATE AS day
FROM {{metrics_load}}
WHERE reporting_date >= '10000000' AND day IS NOT NULL
