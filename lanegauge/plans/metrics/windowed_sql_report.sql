SELECT seller_type, count(*) AS shipment_rows, count(DISTINCT tracking_id) AS parcels,
    20240111 AS window_start, 20240209 AS window_end
FROM shipments
WHERE origin_date_key BETWEEN 20240111 AND 20240209
GROUP BY seller_type
