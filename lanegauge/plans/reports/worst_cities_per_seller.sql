SELECT seller_type,
    row_number() OVER (
        PARTITION BY seller_type ORDER BY l.breach_pct DESC, breach_den DESC, destination_city
    )::INTEGER AS place,
    destination_city, breach_num, breach_den, l.breach_pct, s.breach_pct AS seller_breach_pct
FROM {{seller_city_rollup}} l
JOIN {{seller_overview}} s USING (seller_type)
WHERE breach_den >= 50 AND breach_num > 0
QUALIFY place <= 3
