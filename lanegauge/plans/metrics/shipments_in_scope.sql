SELECT s.* REPLACE (if(lower(s.payment_type) = 'prepaid', 'prepaid', 'cod') AS payment_type),
    g.destination_city
FROM shipments s
LEFT JOIN {{geo_reporting_city}} g ON g.geo_key = s.dest_geo_key
WHERE s.seller_type NOT IN ('OWN', 'INTERNAL', 'TEST')
