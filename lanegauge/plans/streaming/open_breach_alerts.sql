WITH grouped AS (
    SELECT struct_pack(seller_type, reporting_date) AS g, * FROM {{metrics_load}}
    WHERE seller_type IS NOT NULL
)
SELECT g.*, breach_num, breach_den, breach_pct
FROM {{rates_by_group}}
WHERE breach_den >= 50 AND breach_pct > 10
