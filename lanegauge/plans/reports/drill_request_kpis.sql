WITH bounds AS MATERIALIZED {{date_bounds}},
asked AS (
    SELECT *, least(one, other) AS range_start, greatest(one, other) AS range_end
    FROM (
        SELECT *, coalesce(from_date, (SELECT first_date FROM bounds)) AS one,
            coalesce(to_date, (SELECT last_date FROM bounds)) AS other
        FROM drill_requests
    )
),
grouped AS (
    SELECT struct_pack(request_id, range_start, range_end) AS g, m.*
    FROM asked a
    JOIN {{metrics_load}} m ON m.seller_type = a.seller_type
    WHERE (a.destination_city IS NULL OR a.destination_city = m.destination_city)
        AND reporting_date BETWEEN strftime(range_start, '%Y%m%d') AND strftime(range_end, '%Y%m%d')
    UNION ALL BY NAME
    SELECT struct_pack(request_id, range_start, range_end) AS g FROM asked
)
SELECT g.*, * EXCLUDE (g) FROM {{kpis_by_group}}
