WITH run AS (SELECT DATE '2024-02-09' AS as_of, 20240110 AS first_day, 20240208 AS last_day)
SELECT * FROM {{daily_metrics}}
