SELECT s.tracking_id, g.destination_city
FROM shipments s
LEFT JOIN {{geo_reporting_city}} g ON g.geo_key = s.dest_geo_key
GROUP BY ALL
