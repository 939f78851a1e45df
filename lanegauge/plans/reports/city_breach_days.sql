WITH grouped AS (
    SELECT struct_pack(destination_city, day) AS g, * FROM {{dated_metrics}}
    WHERE destination_city IS NOT NULL
)
SELECT g.*, breach_num, breach_den, breach_pct FROM {{rates_by_group}}
