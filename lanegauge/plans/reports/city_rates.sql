WITH grouped AS (SELECT destination_city AS g, * FROM {{metrics_load}})
SELECT g AS destination_city, phin AS volume, COLUMNS('_pct$')
FROM {{rates_by_group}}
WHERE g IS NOT NULL
