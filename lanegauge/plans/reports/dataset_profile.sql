SELECT count(*) AS row_count, count(DISTINCT seller_type) AS seller_count,
    count(DISTINCT destination_city) AS city_count
FROM {{metrics_load}}
