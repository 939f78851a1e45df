WITH grouped AS (
    SELECT struct_pack(seller_type, destination_city) AS g, * FROM {{metrics_load}}
    WHERE seller_type IS NOT NULL AND destination_city IS NOT NULL
)
SELECT g.*, * EXCLUDE (g)
FROM {{rates_by_group}}
