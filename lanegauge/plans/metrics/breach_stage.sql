SELECT strftime(promised_ts, '%Y%m%d')::INTEGER AS reporting_date,
    destination_city, seller_type, payment_type,
    count(DISTINCT tracking_id) FILTER (breached) AS breach_num,
    count(tracking_id) AS breach_den,
    count(DISTINCT tracking_id) FILTER (breached AND days_late > 1) AS breach_plus1_num
FROM {{shipment_outcomes}}
GROUP BY ALL
