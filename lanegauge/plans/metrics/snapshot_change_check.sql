WITH published AS MATERIALIZED {{metrics_of_day_before}},
fresh AS MATERIALIZED {{daily_metrics}}
SELECT reporting_date,
    count(*) FILTER (side = 'old') AS old_rows,
    count(*) FILTER (side = 'new') AS new_rows,
    count(*) FILTER (side = 'removed') AS removed_rows,
    count(*) FILTER (side = 'added') AS added_rows,
    bool_or(side IN ('removed', 'added')) AS changed
FROM (
    SELECT reporting_date, 'old' AS side FROM published
    UNION ALL SELECT reporting_date, 'new' FROM fresh
    UNION ALL SELECT reporting_date, 'removed' FROM (FROM published EXCEPT ALL FROM fresh)
    UNION ALL SELECT reporting_date, 'added' FROM (FROM fresh EXCEPT ALL FROM published)
)
GROUP BY reporting_date
