SELECT created_date_key AS reporting_date, destination_city, seller_type, payment_type,
    count(DISTINCT tracking_id) AS fm_created,
    count(DISTINCT tracking_id) FILTER (origin_date_key IS NOT NULL) AS fm_picked,
    count(DISTINCT tracking_id) FILTER (origin_date_key = created_date_key) AS fm_d0_picked
FROM {{shipments_in_scope}}
WHERE lower(shipment_type) <> 'rvp'
GROUP BY ALL
