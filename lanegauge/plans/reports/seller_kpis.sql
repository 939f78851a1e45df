WITH grouped AS (
    SELECT 1 AS g, * FROM {{drill_range}} WHERE seller_type = 'QZA'
    UNION ALL BY NAME SELECT 1 AS g
)
SELECT * EXCLUDE (g) FROM {{kpis_by_group}}
