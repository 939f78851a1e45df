WITH grouped AS (
    SELECT struct_pack(destination_city, week_start := date_trunc('week', day)::DATE) AS g, *
    FROM {{dated_metrics}}
    WHERE destination_city IS NOT NULL
),
weeks AS (SELECT g.*, phin AS volume, conv_pct, breach_pct FROM {{rates_by_group}})
SELECT w.*, p.volume AS previous_volume, p.conv_pct AS previous_conv_pct,
    p.breach_pct AS previous_breach_pct,
    if(p.volume > 0, 100 * (w.volume - p.volume) / p.volume, NULL) AS volume_growth_pct
FROM weeks w
LEFT JOIN weeks p ON p.destination_city = w.destination_city AND p.week_start = w.week_start - 7
