SELECT * EXCLUDE (payment_norm) REPLACE (m.reporting_date::INTEGER AS reporting_date),
    'history' AS row_source
FROM {{metrics_load}} m
WHERE m.reporting_date NOT BETWEEN '20240111' AND '20240209'
UNION ALL
SELECT reporting_date, destination_city, seller_type, payment_type,
    coalesce(COLUMNS(* EXCLUDE (reporting_date, destination_city, seller_type, payment_type)), 0),
    'refresh'
FROM {{daily_metrics}}
