SELECT *
FROM {{conversion_stage}}
NATURAL LEFT JOIN {{pickup_stage}}
NATURAL LEFT JOIN {{hub_stage}}
NATURAL LEFT JOIN {{attempt_stage}}
NATURAL LEFT JOIN {{breach_stage}}
WHERE reporting_date BETWEEN (SELECT first_day FROM run) AND (SELECT last_day FROM run)
