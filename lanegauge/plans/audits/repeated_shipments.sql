SELECT tracking_id, row_count, versions, cities,
    CASE WHEN versions = 1 THEN 'exact_copy' WHEN cities > 1 THEN 'several_cities'
         ELSE 'conflicting' END AS kind
FROM (SELECT tracking_id, count(*) AS row_count, count(DISTINCT s) AS versions
    FROM shipments s GROUP BY 1)
JOIN (SELECT tracking_id, count(*) AS cities FROM {{shipment_city_bridge}} GROUP BY 1)
    USING (tracking_id)
WHERE row_count > 1
