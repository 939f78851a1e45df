WITH proofs AS (
    SELECT tracking_id, loaded_at FROM tasks
    WHERE lower(attempt_type) = 'customer' AND actioned_flag = 1
)
SELECT update_id, u.tracking_id, changed_at, count(loaded_at) > 0 AS proven,
    min(loaded_at) AS proof_at
FROM shipment_updates u
LEFT JOIN proofs p ON p.tracking_id = u.tracking_id
    AND loaded_at BETWEEN changed_at - INTERVAL 24 HOUR AND changed_at + INTERVAL 24 HOUR
WHERE u.tracking_id IS NOT NULL AND change_type <> 'delete'
    AND lower(current_status) IN ('delivered', 'delivery_update')
GROUP BY ALL
