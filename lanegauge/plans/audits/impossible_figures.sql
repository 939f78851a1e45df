SELECT rate, seller_type, count(*) AS row_count, sum(surplus) AS excess,
    min(reporting_date) AS first_date, max(reporting_date) AS last_date
FROM (
    SELECT seller_type, reporting_date,
        breach_num - breach_den AS breach_pct,
        first_attempt_delivered - fac_deno AS fac_pct,
        zero_attempt_num - phin AS zrto_pct,
        conv_num - phin AS conv_pct,
        fm_picked - fm_created AS pickup_pct,
        fm_d0_picked - fm_created AS same_day_pickup_pct,
        d0_ofd - dhin AS same_day_ofd_pct,
        total_delivered_attempts - total_attempts AS attempt_success_pct,
        rfr_num - rfr_deno AS reschedule_pct,
        breach_plus1_num - breach_den AS long_breach_pct
    FROM {{metrics_load}}
) UNPIVOT (surplus FOR rate IN (COLUMNS('_pct$')))
WHERE surplus > 0
GROUP BY ALL
