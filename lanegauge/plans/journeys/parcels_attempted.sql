-- The exact counts that approx_parcels_attempted estimates.
SELECT seller_type, span_days, count(DISTINCT tracking_id) AS parcels
FROM (SELECT *, unnest([1, 7, 30]) AS span_days FROM tasks)
JOIN {{real_days}} ON key = task_date_key
WHERE DATE '2024-02-10' - day BETWEEN 1 AND span_days
    AND tracking_id IS NOT NULL AND seller_type IS NOT NULL
    AND lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer'
GROUP BY ALL
