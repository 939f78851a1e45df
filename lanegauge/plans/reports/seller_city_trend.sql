SELECT * EXCLUDE (seller_type, destination_city)
FROM {{lane_days}}
WHERE seller_type = 'QZA' AND destination_city = 'METRO'
    AND reporting_date BETWEEN '20231216' AND '20240114'
