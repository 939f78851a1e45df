-- The city table over today's refresh and all accepted uploads, with the rows of each origin.
WITH metric_rows AS MATERIALIZED (
    SELECT COLUMNS(*)::VARCHAR, '0' AS uploaded FROM {{daily_metrics}}
    UNION ALL BY NAME
    SELECT * EXCLUDE (upload_id, row_no), '1' AS uploaded FROM {{accepted_records}}
)
SELECT *
FROM (
    SELECT destination_city,
        count(*) FILTER (uploaded = 0) AS published_rows,
        count(*) FILTER (uploaded = 1) AS uploaded_rows
    FROM {{metrics_load}}
    GROUP BY ALL
)
JOIN {{city_rates}} USING (destination_city)
