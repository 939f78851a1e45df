WITH stored AS (
    SELECT 'metrics_2024-02-08' AS snapshot_name, * FROM (
        WITH run AS (SELECT DATE '2024-02-08' AS as_of, 20240109 AS first_day, 20240207 AS last_day)
        SELECT * FROM {{daily_metrics}}
    )
    UNION ALL SELECT 'metrics_2024-02-09', * FROM {{metrics_of_day_before}}
    UNION ALL SELECT 'metrics_2024-02-10', * FROM {{daily_metrics}}
)
SELECT snapshot_name, count(reporting_date) AS row_count,
    min(reporting_date) AS first_date, max(reporting_date) AS last_date,
    coalesce(sum(phin), 0)::BIGINT AS phin,
    coalesce(sum(breach_plus1_num), 0)::BIGINT AS breach_plus1_num
FROM (VALUES ('metrics_2024-02-08'), ('metrics_2024-02-09'), ('metrics_2024-02-10'))
    n(snapshot_name)
LEFT JOIN stored USING (snapshot_name)
GROUP BY snapshot_name
