SELECT task_date_key, count(*) AS attempts,
    count(*) FILTER (arrived <= deadline) AS on_time,
    count(*) FILTER (arrived <= deadline + INTERVAL 7 DAY) - on_time AS within_7_days,
    count(*) FILTER (arrived <= deadline + INTERVAL 29 DAY) - within_7_days - on_time
        AS within_window,
    count(*) FILTER (arrived > deadline + INTERVAL 29 DAY) AS after_window,
    count(*) - count(arrived) AS unknown_arrival
FROM (
    SELECT task_date_key, tracking_id, tasklist_id, day + INTERVAL 32 HOUR AS deadline,
        min(loaded_at) AS arrived
    FROM tasks JOIN {{real_days}} ON key = task_date_key
    WHERE tracking_id IS NOT NULL AND tasklist_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY task_date_key
