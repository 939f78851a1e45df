-- The parcels that the models learn from and score, with their labels.
SELECT tracking_id, created.day,
    nullif(breach_bucket, 'not_due') NOT IN ('delivered_on_time', 'ofd_on_time', 'rto_on_time')
        AS breached,
    CASE WHEN rto_date_key IS NOT NULL THEN true
         WHEN lower(current_status) IN ('delivered', 'delivery_update') THEN false END AS went_back,
    if(sent_out.day - created.day BETWEEN 0 AND 60, sent_out.day - created.day, NULL) AS actual_days
FROM (
    SELECT * FROM (SELECT DISTINCT * FROM {{shipments_in_scope}} WHERE tracking_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY tracking_id) = 1
)
JOIN {{real_days}} created ON created.key = created_date_key
LEFT JOIN {{real_days}} sent_out ON sent_out.key = first_ofd_date_key
