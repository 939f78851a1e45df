SELECT *
FROM shipment_updates
WHERE tracking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY changed_at DESC, update_id DESC) = 1
