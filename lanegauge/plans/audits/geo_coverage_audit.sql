WITH used AS (
    SELECT dest_geo_key, count(*) AS shipment_rows, count(DISTINCT tracking_id) AS parcels
    FROM shipments GROUP BY 1
),
areas AS (
    SELECT geo_key, count(*) AS n, count(DISTINCT [destination_city]) AS cities,
        max(destination_city) AS city
    FROM {{geo_reporting_city}} GROUP BY 1
)
SELECT dest_geo_key,
    CASE WHEN dest_geo_key IS NULL THEN 'null_key' WHEN n IS NULL THEN 'unmatched'
         WHEN cities > 1 THEN 'ambiguous' WHEN city IS NULL THEN 'no_city'
         WHEN n > 1 THEN 'repeated' END AS problem,
    coalesce(n, 0) AS geo_rows, shipment_rows, parcels
FROM used LEFT JOIN areas ON geo_key = dest_geo_key
WHERE problem IS NOT NULL
