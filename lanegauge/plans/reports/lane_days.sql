-- Volume and four rates for every known seller and city on each of their days.
WITH grouped AS (
    SELECT struct_pack(seller_type, destination_city, reporting_date) AS g, * FROM {{metrics_load}}
    WHERE seller_type IS NOT NULL AND destination_city IS NOT NULL
)
SELECT g.*,
    if(year(try_strptime(g.reporting_date, '%Y%m%d')) > 0,
       strftime(try_strptime(g.reporting_date, '%Y%m%d'), '%d %b'), g.reporting_date) AS day_label,
    phin AS volume, breach_pct, fac_pct, zrto_pct, conv_pct
FROM {{rates_by_group}}
