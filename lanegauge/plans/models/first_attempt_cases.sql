-- The first attempts that the model learns from and scores, with their label.
SELECT tracking_id, day, tasklist_id, actioned_flag IS NOT DISTINCT FROM 1 AS delivered
FROM (SELECT DISTINCT * FROM {{tasks_in_scope}})
JOIN {{real_days}} ON key = task_date_key
WHERE lower(tasklist_type) = 'runsheet' AND lower(attempt_type) = 'customer'
    AND attempt_no = 1 AND attempt_key IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY tracking_id, tasklist_id) = 1
