WITH turns AS MATERIALIZED (
    SELECT upload_id, row_count, row_number() OVER (ORDER BY received_at, upload_id) AS turn
    FROM {{upload_validation}} JOIN uploads USING (upload_id)
    WHERE status = 'accepted'
),
arrived AS MATERIALIZED (
    SELECT seller_type, destination_city, 0 AS turn, count(*) AS n
    FROM {{metrics_load}} GROUP BY ALL
    UNION ALL
    SELECT seller_type, destination_city, turn, count(*)
    FROM {{cleaned_records}} JOIN turns USING (upload_id)
    GROUP BY ALL
)
SELECT upload_id, row_count AS incoming_rows, coalesce(sum(n), 0)::BIGINT AS current_rows,
    count(DISTINCT seller_type) AS current_sellers,
    count(DISTINCT destination_city) AS current_cities,
    current_rows + row_count AS total_after
FROM turns LEFT JOIN arrived ON arrived.turn < turns.turn
GROUP BY upload_id, row_count
