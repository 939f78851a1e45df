WITH days AS MATERIALIZED {{city_breach_days}},
tested AS (
    SELECT d.destination_city, d.day AS report_day, d.breach_num, d.breach_den,
        sum(p.breach_num) / sum(p.breach_den) AS baseline
    FROM days d
    JOIN days p ON p.destination_city = d.destination_city AND p.day BETWEEN d.day - 28
        AND d.day - 1
    WHERE d.breach_den >= 20
    GROUP BY ALL
    HAVING sum(p.breach_den) >= 200 AND baseline > 0 AND baseline < 1
)
SELECT *,
    (breach_num - breach_den * baseline) / sqrt(abs(breach_den * baseline * (1 - baseline)))
        AS z_score
FROM tested
WHERE z_score > 3
