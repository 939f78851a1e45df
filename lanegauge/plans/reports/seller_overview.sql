WITH grouped AS (SELECT seller_type AS g, * FROM {{metrics_load}})
SELECT g AS seller_type, phin AS volume, COLUMNS('_pct$'),
    rank() OVER (ORDER BY phin DESC) AS volume_rank
FROM {{rates_by_group}}
WHERE g IS NOT NULL
