SELECT dimension, member, count(*) AS row_count
FROM {{metrics_load}} UNPIVOT (member FOR dimension IN (seller_type, destination_city,
    reporting_date))
GROUP BY ALL
