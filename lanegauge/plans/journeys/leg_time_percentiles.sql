WITH days AS MATERIALIZED {{real_days}},
legs AS (
    SELECT DISTINCT tracking_id, destination_city,
        unnest(['pickup', 'linehaul', 'dispatch']) AS leg,
        unnest([created_date_key, origin_date_key, hub_date_key]) AS start_key,
        unnest([origin_date_key, hub_date_key, first_ofd_date_key]) AS end_key
    FROM {{shipments_in_scope}}
    WHERE tracking_id IS NOT NULL
),
sorted AS (
    SELECT destination_city, leg, count(*) AS n,
        list_sort(list((b.day - a.day)::INTEGER)) AS lengths
    FROM legs JOIN days a ON a.key = start_key JOIN days b ON b.key = end_key
    WHERE end_key >= start_key
    GROUP BY ALL
)
SELECT destination_city, leg, n AS observations, lengths[(50 * n + 99) // 100] AS p50_days,
    lengths[(90 * n + 99) // 100] AS p90_days, lengths[(99 * n + 99) // 100] AS p99_days
FROM sorted
