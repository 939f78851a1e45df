WITH bad AS (
    SELECT *, day - 1 IS DISTINCT
    FROM lag(day) OVER (PARTITION BY destination_city ORDER BY day) AS opens
    FROM {{city_breach_days}}
    WHERE breach_pct > 10
),
runs AS (
    SELECT *, max(day) FILTER (opens) OVER (PARTITION BY destination_city ORDER BY day) AS first_day
    FROM bad
)
SELECT destination_city, first_day, max(day) AS last_day, count(*) AS streak_days,
    sum(breach_num) AS breach_num, sum(breach_den) AS breach_den
FROM runs
GROUP BY ALL
HAVING count(*) >= 3
