WITH RECURSIVE visits AS MATERIALIZED (SELECT tracking_id, tasklist_id FROM {{attempt_sequences}}),
links AS MATERIALIZED (
    SELECT DISTINCT a.tasklist_id AS sheet, b.tasklist_id AS neighbour
    FROM visits a JOIN visits b USING (tracking_id)
),
-- Only a sheet without a smaller neighbour can be the smallest of its route.
reached(origin, sheet) AS (
    SELECT sheet, sheet FROM links GROUP BY sheet HAVING min(neighbour) = sheet
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (sheet) WHERE neighbour > origin
)
SELECT tasklist_id, route_id, count(*) OVER route AS route_sheets,
    (sum(count(*)) OVER route)::BIGINT AS route_attempts
FROM visits
JOIN (SELECT sheet, min(origin) AS route_id FROM reached GROUP BY sheet) ON sheet = tasklist_id
GROUP BY tasklist_id, route_id
WINDOW route AS (PARTITION BY route_id)
