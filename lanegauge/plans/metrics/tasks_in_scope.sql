SELECT t.tracking_id, tasklist_id, t.tracking_id || tasklist_id AS attempt_key, task_date_key,
    destination_city, seller_type,
    if(lower(t.payment_type) = 'prepaid', 'prepaid', 'cod') AS payment_type,
    tasklist_type, attempt_type, actioned_flag, attempt_no, undelivered_status
FROM tasks t
LEFT JOIN {{shipment_city_bridge}} b ON b.tracking_id = t.tracking_id
WHERE seller_type NOT IN ('OWN', 'INTERNAL', 'TEST', 'LOCKER') AND lower(facility_type) <> 'large'
