WITH totals AS (
    SELECT seller_type, destination_city,
        sum(COLUMNS(* EXCLUDE (reporting_date, destination_city, seller_type, payment_type,
            payment_norm)))
    FROM {{metrics_load}}
    WHERE seller_type IS NOT NULL AND destination_city IS NOT NULL
    GROUP BY ALL
),
fractions AS (
    SELECT seller_type, destination_city,
        if(fm_created > 0, fm_picked / fm_created, 0) AS pickup_pct,
        if(fm_created > 0, fm_d0_picked / fm_created, 0) AS same_day_pickup_pct,
        if(dhin > 0, d0_ofd / dhin, 0) AS same_day_ofd_pct,
        if(total_attempts > 0, total_delivered_attempts / total_attempts, 0) AS attempt_success_pct,
        if(rfr_deno > 0, rfr_num / rfr_deno, 0) AS reschedule_pct,
        if(breach_den > 0, breach_plus1_num / breach_den, 0) AS long_breach_pct
    FROM totals
)
SELECT seller_type, destination_city, round_even(COLUMNS('_pct$') * 100 * 100, 0) / 100
FROM fractions
