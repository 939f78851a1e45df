WITH reported AS (
    SELECT seller_type, destination_city, day AS report_day, sum(phin) AS volume
    FROM {{dated_metrics}}
    WHERE seller_type IS NOT NULL AND destination_city IS NOT NULL
        AND day <= DATE '2024-01-28'
    GROUP BY ALL
), followed AS (
    SELECT *, lead(report_day, 1, DATE '2024-01-29') OVER lane AS next_day,
        lag(report_day, 6) OVER lane AS run_start,
        avg(volume) OVER (lane ROWS 6 PRECEDING) AS daily_volume
    FROM reported
    WINDOW lane AS (PARTITION BY seller_type, destination_city ORDER BY report_day)
)
SELECT seller_type, destination_city, report_day + 1 AS first_day, next_day - 1 AS last_day,
    (next_day - report_day - 1)::INT AS missing_days,
    missing_days * daily_volume AS expected_volume, next_day = DATE '2024-01-29' AS open
FROM followed
WHERE run_start = report_day - 6 AND next_day > report_day + 1
