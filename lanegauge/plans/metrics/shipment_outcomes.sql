-- The shipments in scope, each with what its row says about the parcel.
SELECT s.*,
    lower(current_status) IN ('delivered', 'delivery_update') AS delivered,
    coalesce(first_ofd_date_key::VARCHAR, first_undelivery_status, last_undelivery_status) IS NULL
        AND rto_date_key > promised_date_key AS returned_untried,
    breach_bucket NOT IN ('not_due', 'delivered_on_time', 'ofd_on_time', 'rto_on_time') AS breached,
    coalesce(sent_out.day, sent_back.day) IS NULL AS still_open,
    coalesce(sent_out.day, sent_back.day, (SELECT as_of FROM run)) - promised_ts::DATE AS days_late
FROM {{shipments_in_scope}} s
LEFT JOIN {{real_days}} sent_out ON sent_out.key = s.first_ofd_date_key
LEFT JOIN {{real_days}} sent_back ON sent_back.key = s.rto_date_key
