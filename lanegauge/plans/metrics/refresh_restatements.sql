WITH figures AS (
    SELECT *
    FROM (
        SELECT 'old' AS side, * FROM {{daily_metrics}}
        UNION ALL SELECT 'new', * FROM {{metrics_after_updates}}
    ) UNPIVOT INCLUDE NULLS (figure FOR measure IN (
        COLUMNS(* EXCLUDE (side, reporting_date, destination_city, seller_type, payment_type))
    ))
    WHERE reporting_date BETWEEN 20240113 AND 20240209
)
SELECT reporting_date, destination_city, seller_type, payment_type, measure,
    coalesce(max(figure) FILTER (side = 'old'), 0) AS old_value,
    coalesce(max(figure) FILTER (side = 'new'), 0) AS new_value,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN min(side) = 'new' THEN 'added' ELSE 'removed' END
        AS row_change
FROM figures
GROUP BY ALL
HAVING old_value <> new_value
