SELECT created_date_key, seller_type, count(DISTINCT tracking_id) AS created,
    count(DISTINCT tracking_id) FILTER (origin_date_key IS NOT NULL) AS picked,
    count(DISTINCT tracking_id) FILTER (hub_date_key IS NOT NULL) AS at_hub,
    count(DISTINCT tracking_id) FILTER (first_ofd_date_key IS NOT NULL) AS dispatched,
    count(DISTINCT tracking_id) FILTER (s.delivered) AS delivered,
    count(DISTINCT tracking_id) FILTER (rto_date_key IS NOT NULL) AS returned,
    count(DISTINCT tracking_id) FILTER (s.breached) AS breached
FROM {{shipment_outcomes}} s
WHERE tracking_id IS NOT NULL AND lower(shipment_type) = 'forward'
    AND created_date_key IN (SELECT key FROM {{real_days}})
GROUP BY ALL
