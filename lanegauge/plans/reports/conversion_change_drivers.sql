WITH cities AS (
    SELECT destination_city,
        sum(phin) FILTER (reporting_date < '20240115') AS volume_before,
        sum(phin) FILTER (reporting_date >= '20240115') AS volume_after,
        sum(conv_num) FILTER (reporting_date < '20240115') AS delivered_before,
        sum(conv_num) FILTER (reporting_date >= '20240115') AS delivered_after
    FROM {{metrics_load}}
    WHERE reporting_date BETWEEN '20240101' AND '20240128'
    GROUP BY destination_city
    HAVING volume_before > 0 AND volume_after > 0
)
SELECT destination_city,
    volume_before / sum(volume_before) OVER () AS share_before,
    volume_after / sum(volume_after) OVER () AS share_after,
    delivered_before / volume_before AS rate_before,
    delivered_after / volume_after AS rate_after,
    (rate_after - rate_before) * (share_before + share_after) / 2 AS rate_effect,
    (share_after - share_before) * (rate_before + rate_after) / 2 AS mix_effect
FROM cities
