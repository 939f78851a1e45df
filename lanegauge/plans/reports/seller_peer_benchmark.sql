WITH cells AS (
    SELECT seller_type, destination_city, payment_norm, sum(phin) AS phin, sum(conv_num) AS conv_num
    FROM {{metrics_load}}
    GROUP BY ALL
),
compared AS (
    SELECT c.*, sum(peer.conv_num) / sum(peer.phin) AS peer_rate
    FROM cells c
    JOIN cells peer ON peer.destination_city = c.destination_city
        AND peer.payment_norm = c.payment_norm AND peer.seller_type <> c.seller_type
    WHERE c.phin > 0
    GROUP BY ALL
    HAVING sum(peer.phin) > 0
)
SELECT seller_type, count(*) AS cells, sum(phin) AS volume, sum(conv_num) AS delivered,
    sum(phin * peer_rate) AS expected_delivered,
    if(expected_delivered > 0, delivered / expected_delivered, NULL) AS conversion_index
FROM compared
GROUP BY seller_type
