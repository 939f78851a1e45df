WITH dated AS MATERIALIZED {{dated_metrics}},
grouped AS (
    SELECT struct_pack(seller_type := d.seller_type, report_day := d.day) AS g, m.*
    FROM (SELECT DISTINCT seller_type, day FROM dated) d
    JOIN dated m ON m.seller_type = d.seller_type AND m.day BETWEEN d.day - 6 AND d.day
)
SELECT g.seller_type, g.report_day, days_reported, phin AS volume,
    breach_pct, fac_pct, zrto_pct, conv_pct
FROM {{rates_by_group}}
JOIN (SELECT g AS span, count(DISTINCT day) AS days_reported FROM grouped GROUP BY g) ON span = g
