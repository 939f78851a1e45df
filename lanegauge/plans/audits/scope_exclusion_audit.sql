SELECT table_name, reason, seller_type, count(*) AS row_count,
    count(DISTINCT tracking_id) AS parcels
FROM (
    SELECT 'shipments' AS table_name, seller_type, tracking_id,
        CASE WHEN seller_type IS NULL THEN 'unknown_seller'
             WHEN seller_type IN ('OWN', 'INTERNAL', 'TEST') THEN 'excluded_seller'
             WHEN shipment_type IS NULL THEN 'unknown_shipment_type'
             WHEN lower(shipment_type) = 'rvp' THEN 'excluded_shipment_type' END AS reason
    FROM shipments
    UNION ALL
    SELECT 'tasks', seller_type, tracking_id,
        CASE WHEN seller_type IS NULL THEN 'unknown_seller'
             WHEN seller_type IN ('OWN', 'INTERNAL', 'TEST', 'LOCKER') THEN 'excluded_seller'
             WHEN facility_type IS NULL THEN 'unknown_facility_type'
             WHEN lower(facility_type) = 'large' THEN 'excluded_facility_type' END
    FROM tasks
)
WHERE reason IS NOT NULL
GROUP BY ALL
