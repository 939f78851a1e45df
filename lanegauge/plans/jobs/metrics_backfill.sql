WITH run AS (SELECT DATE '2024-02-10' AS as_of, 20231211 AS first_day, 20240209 AS last_day)
SELECT * FROM {{daily_metrics}}
