-- Odd steps refit the sellers and even steps the cities, so twenty sweeps are forty steps.
WITH RECURSIVE lanes AS MATERIALIZED (
    SELECT *, sum(breach_num) OVER () / sum(breach_den) OVER () AS base
    FROM {{seller_city_rollup}}
    WHERE breach_den > 0 AND breach_num >= 0
),
both_ways AS MATERIALIZED (
    SELECT 'seller' AS side, seller_type AS own, destination_city AS other, * FROM lanes
    UNION ALL
    SELECT 'city', destination_city, seller_type, * FROM lanes
),
fit(step, dimension, member, promises, factor) AS (
    SELECT DISTINCT 0, 'city', destination_city, 0::DOUBLE, 1::DOUBLE FROM lanes
    UNION ALL
    SELECT step + 1, side, own, sum(breach_den),
        (10 + sum(breach_num)) / (10 + sum(breach_den * base * factor))
    FROM fit JOIN both_ways ON other = member AND side <> dimension
    WHERE step < 40
    GROUP BY step, side, own
)
SELECT dimension, member, promises AS breach_den, factor
FROM fit
WHERE step >= 39
