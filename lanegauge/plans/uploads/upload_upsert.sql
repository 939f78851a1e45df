SELECT reporting_date, destination_city, seller_type, payment_norm,
    * EXCLUDE (reporting_date, destination_city, seller_type, payment_norm,
               payment_type, row_no, received_at)
FROM (
    SELECT * FROM {{metrics_load}}
    UNION ALL BY NAME
    SELECT r.*, received_at FROM {{cleaned_records}} r JOIN uploads USING (upload_id)
)
QUALIFY rank() OVER (
    PARTITION BY reporting_date, destination_city, seller_type, payment_norm
    ORDER BY received_at DESC NULLS LAST, upload_id DESC, row_no DESC
) = 1
