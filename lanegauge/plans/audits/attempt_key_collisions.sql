SELECT tracking_id || tasklist_id AS attempt_key,
    count(DISTINCT (tracking_id, tasklist_id)) AS pairs,
    count(*) AS task_rows, min(tracking_id) AS first_tracking_id,
    max(tracking_id) AS last_tracking_id
FROM tasks
WHERE attempt_key IS NOT NULL
GROUP BY attempt_key
HAVING pairs > 1
