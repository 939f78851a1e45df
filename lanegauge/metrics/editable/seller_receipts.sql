-- What each seller handed over at origin within the reporting window (Spark SQL).
SELECT
    seller_type,
    count(*) AS shipment_rows,
    count(DISTINCT tracking_id) AS parcels,
    {start_date} AS window_start,
    {end_date} AS window_end
FROM shipments
WHERE origin_date_key BETWEEN {start_date} AND {end_date}
GROUP BY seller_type;
