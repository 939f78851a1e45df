-- The exact sizes of all lanes, of which approx_heavy_lanes finds the largest.
SELECT seller_type, destination_city, count(*) AS shipment_rows
FROM {{shipments_in_scope}}
WHERE destination_city IS NOT NULL
GROUP BY ALL
