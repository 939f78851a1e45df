WITH days AS MATERIALIZED {{real_days}},
evenings AS (
    SELECT tracking_id, destination_city, hub.day AS arrived, sent_out.day AS sent_out,
        sent_back.day AS sent_back, DATE '2024-01-11' + unnest(range(30))::INTEGER AS report_day
    FROM {{shipments_in_scope}} s
    JOIN days hub ON hub.key = s.hub_date_key
    LEFT JOIN days sent_out ON sent_out.key = s.first_ofd_date_key
    LEFT JOIN days sent_back ON sent_back.key = s.rto_date_key
    WHERE tracking_id IS NOT NULL
)
SELECT destination_city, report_day, count(DISTINCT tracking_id) AS waiting,
    count(DISTINCT tracking_id) FILTER (report_day - arrived > 2) AS waiting_over_2_days
FROM evenings
WHERE arrived <= report_day AND (sent_out <= report_day OR sent_back <= report_day) IS NOT TRUE
GROUP BY ALL
