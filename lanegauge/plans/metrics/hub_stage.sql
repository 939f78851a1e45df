SELECT hub_date_key AS reporting_date, destination_city, seller_type, payment_type,
    count(DISTINCT tracking_id) FILTER (hub_date_key IS NOT NULL) AS dhin,
    count(DISTINCT tracking_id) FILTER (hub_date_key = first_ofd_date_key) AS d0_ofd
FROM {{shipments_in_scope}}
GROUP BY ALL
