SELECT reporting_date, destination_city, seller_type, payment_type,
    coalesce(max(COLUMNS(* EXCLUDE (reporting_date, destination_city, seller_type, payment_type))),
        0)
FROM (
    {{conversion_stage}}
    UNION ALL BY NAME {{pickup_stage}}
    UNION ALL BY NAME {{hub_stage}}
    UNION ALL BY NAME {{attempt_stage}}
    UNION ALL BY NAME {{breach_stage}}
)
WHERE reporting_date BETWEEN 20240111 AND 20240209
GROUP BY ALL
