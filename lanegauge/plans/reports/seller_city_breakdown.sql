WITH grouped AS (SELECT destination_city AS g, * FROM {{drill_range}} WHERE seller_type = 'QZA')
SELECT g AS destination_city, phin AS volume, COLUMNS('_pct$'),
    rank() OVER (ORDER BY phin DESC) AS volume_rank
FROM {{rates_by_group}}
WHERE g IS NOT NULL AND phin > 0
