WITH graded AS (SELECT destination_city AS g, * FROM {{city_rates}})
SELECT g AS destination_city, * EXCLUDE (g)
FROM {{grades_by_group}}
