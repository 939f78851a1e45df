-- The volumes that the forecast learns from and is held against.
SELECT destination_city, day, sum(phin) AS volume
FROM {{dated_metrics}}
WHERE destination_city IS NOT NULL
GROUP BY ALL
