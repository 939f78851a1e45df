SELECT * FROM shipments s
WHERE NOT EXISTS (SELECT 1 FROM shipment_updates u WHERE u.tracking_id = s.tracking_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, change_type, changed_at, arrived_at)
FROM {{winning_updates}}
WHERE change_type <> 'delete'
