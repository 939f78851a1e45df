-- Headline figures of the rows in "grouped", per value of g. A row of nulls counts for nothing.
WITH fractions AS (
    SELECT g, count(phin) AS row_count, coalesce(trunc(sum(phin)), 0)::BIGINT AS volume,
        if(sum(breach_den) > 0, sum(breach_num) / sum(breach_den), 0) AS breach_pct,
        if(sum(fac_deno) > 0, sum(first_attempt_delivered) / sum(fac_deno), 0) AS fac_pct,
        if(sum(phin) > 0, sum(zero_attempt_num) / sum(phin), 0) AS zrto_pct,
        if(sum(phin) > 0, sum(conv_num) / sum(phin), 0) AS conv_pct
    FROM grouped
    GROUP BY g
)
SELECT g, row_count, volume, printf('%.2f', COLUMNS('_pct$') * 100)::DOUBLE
FROM fractions
