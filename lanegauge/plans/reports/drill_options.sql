WITH sellers AS (
    SELECT seller_type, row_number() OVER (ORDER BY seller_type) AS seller_position
    FROM {{drill_range}}
    WHERE seller_type IS NOT NULL
    GROUP BY seller_type
),
cities AS (
    SELECT seller_type, destination_city,
        row_number() OVER (PARTITION BY seller_type ORDER BY destination_city) AS city_position
    FROM {{drill_range}}
    WHERE destination_city IS NOT NULL
    GROUP BY seller_type, destination_city
    HAVING sum(phin) > 0
)
SELECT seller_type, destination_city, seller_position, city_position
FROM sellers LEFT JOIN cities USING (seller_type)
