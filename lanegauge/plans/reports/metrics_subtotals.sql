WITH grouped AS (
    SELECT *, struct_pack(
        by_seller := subset & 1 > 0, by_city := subset & 2 > 0, by_payment := subset & 4 > 0,
        seller_type := if(subset & 1 > 0, seller_type, NULL),
        destination_city := if(subset & 2 > 0, destination_city, NULL),
        payment_norm := if(subset & 4 > 0, payment_norm, NULL)
    ) AS g
    FROM (SELECT *, unnest(range(8)) AS subset FROM {{metrics_load}})
)
SELECT g.*, phin AS volume, breach_pct, fac_pct, zrto_pct, conv_pct
FROM {{rates_by_group}}
