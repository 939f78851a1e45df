SELECT if(both_real, low, DATE '2024-02-10') AS first_date,
    if(both_real, high, DATE '2024-02-10') AS last_date
FROM (
    SELECT try_strptime(min(reporting_date), '%Y%m%d')::DATE AS low,
        try_strptime(max(reporting_date), '%Y%m%d')::DATE AS high,
        year(low) > 0 AND high IS NOT NULL AS both_real
    FROM {{metrics_load}}
)
