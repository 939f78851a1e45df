WITH graded AS (SELECT seller_type AS g, * FROM {{seller_overview}})
SELECT * EXCLUDE (g)
FROM {{seller_report_formatted}}
JOIN {{grades_by_group}} ON g = seller_type
