WITH grouped AS (SELECT 1 AS g, * FROM {{metrics_load}} UNION ALL BY NAME SELECT 1 AS g)
SELECT k.* EXCLUDE (g, row_count), p.*, b.*
FROM {{kpis_by_group}} k
POSITIONAL JOIN {{dataset_profile}} p
POSITIONAL JOIN {{date_bounds}} b
