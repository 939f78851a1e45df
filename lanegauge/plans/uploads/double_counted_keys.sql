SELECT reporting_date, destination_city, seller_type, payment_norm, count(*) AS row_count,
    count(DISTINCT upload_id) AS upload_count,
    count(DISTINCT [*COLUMNS(* EXCLUDE (
        reporting_date, destination_city, seller_type, payment_norm, payment_type, upload_id, row_no
    ))]) AS versions,
    sum(phin) - max(phin) AS excess_volume
FROM ({{metrics_load}} UNION ALL BY NAME {{cleaned_records}})
GROUP BY ALL
HAVING count(*) > 1
