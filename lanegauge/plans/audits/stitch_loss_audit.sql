WITH volumes AS (
    SELECT 'pickup' AS stage, fm_created AS volume, * FROM {{pickup_stage}}
    UNION ALL BY NAME SELECT 'hub' AS stage, dhin AS volume, * FROM {{hub_stage}}
    UNION ALL BY NAME SELECT 'attempt' AS stage, total_attempts AS volume, * FROM {{attempt_stage}}
    UNION ALL BY NAME SELECT 'breach' AS stage, breach_den AS volume, * FROM {{breach_stage}}
)
SELECT stage, reporting_date, sum(volume)::BIGINT AS total,
    sum(if(phin IS NOT NULL, volume, 0))::BIGINT AS kept,
    sum(if(destination_city IS NULL, volume, 0))::BIGINT AS lost_no_city,
    sum(if(destination_city IS NOT NULL AND phin IS NULL, volume, 0))::BIGINT AS lost_no_receipt
FROM volumes NATURAL LEFT JOIN {{conversion_stage}}
WHERE reporting_date BETWEEN 20240111 AND 20240209
GROUP BY ALL
