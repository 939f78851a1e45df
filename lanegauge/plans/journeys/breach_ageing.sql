SELECT destination_city, breach_bucket,
    CASE WHEN age > 7 THEN 'over_7' WHEN age > 3 THEN '4_to_7' WHEN age > 1 THEN '2_to_3'
         ELSE 'up_to_1' END AS age_band,
    count(*) AS parcels, count(*) FILTER (all_open) AS open_parcels
FROM (
    SELECT tracking_id, destination_city, breach_bucket, max(days_late) AS age,
        bool_and(still_open) AS all_open
    FROM {{shipment_outcomes}}
    WHERE breached AND tracking_id IS NOT NULL AND promised_ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
