SELECT *, row_number() OVER parcel AS attempt_seq,
    (attempt_day - lag(attempt_day) OVER parcel)::INTEGER AS gap_days
FROM (
    SELECT tracking_id, tasklist_id, min(day) AS attempt_day, min(seller_type) AS seller_type,
        coalesce(
            min('delivered') FILTER (actioned_flag = 1),
            min(lower(undelivered_status)) FILTER (lower(undelivered_status) IN (
                'bad_address', 'no_cash', 'not_home', 'refused', 'reschedule', 'unreachable'
            )),
            'other'
        ) AS outcome
    FROM tasks JOIN {{real_days}} ON key = task_date_key
    WHERE lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer'
        AND tracking_id IS NOT NULL AND tasklist_id IS NOT NULL
    GROUP BY ALL
)
WINDOW parcel AS (PARTITION BY tracking_id ORDER BY attempt_day, tasklist_id)
