WITH updated AS MATERIALIZED {{shipments_merge_updates}}
SELECT * FROM (
    WITH shipments AS (FROM updated),
    run AS (SELECT DATE '2024-02-12' AS as_of, 20240113 AS first_day, 20240211 AS last_day)
    SELECT * FROM {{daily_metrics}}
)
