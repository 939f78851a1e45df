SELECT origin_date_key AS reporting_date, destination_city, seller_type, payment_type,
    count(DISTINCT tracking_id) AS phin,
    count(DISTINCT tracking_id) FILTER (delivered AND lower(shipment_type) = 'forward') AS conv_num,
    count(DISTINCT tracking_id) FILTER (returned_untried) AS zero_attempt_num
FROM {{shipment_outcomes}}
GROUP BY ALL
