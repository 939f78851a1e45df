SELECT * FROM {{lane_days}}
QUALIFY sum(volume) OVER (PARTITION BY seller_type, destination_city) > 0
