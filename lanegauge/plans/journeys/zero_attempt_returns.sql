SELECT r.*, (
    SELECT count(DISTINCT tasklist_id) FROM tasks t
    WHERE t.tracking_id = r.tracking_id
        AND lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer'
) AS attempts_found
FROM (
    SELECT tracking_id, origin_date_key AS reporting_date, destination_city, seller_type,
        payment_type,
        min(promised_date_key) AS promised_date_key, max(rto_date_key) AS rto_date_key
    FROM {{shipment_outcomes}}
    WHERE returned_untried AND tracking_id IS NOT NULL
    GROUP BY ALL
) r
