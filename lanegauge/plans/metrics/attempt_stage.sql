SELECT task_date_key AS reporting_date, destination_city, seller_type, payment_type,
    count(DISTINCT attempt_key) FILTER (visit AND opening AND done) AS first_attempt_delivered,
    count(DISTINCT attempt_key) FILTER (visit AND opening) AS fac_deno,
    count(DISTINCT attempt_key) FILTER (visit AND done) AS total_delivered_attempts,
    count(DISTINCT attempt_key) FILTER (visit) AS total_attempts,
    count(DISTINCT attempt_key) FILTER (met AND undelivered_status = 'reschedule') AS rfr_num,
    count(DISTINCT attempt_key) FILTER (met) AS rfr_deno
FROM (
    SELECT *, attempt_no = 1 AS opening, actioned_flag = 1 AS done,
        attempt_type = 'Customer' AS met,
        lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer' AS visit
    FROM {{tasks_in_scope}}
)
GROUP BY ALL
