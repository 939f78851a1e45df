WITH graded AS (
    SELECT destination_city AS g, * FROM {{seller_city_breakdown}}
    WHERE regexp_matches(upper(destination_city), '^PORT|V.RN')
)
SELECT destination_city,
    format('{:,}', round_even(volume, 0)::BIGINT) AS volume,
    printf('%.1f%%', breach_pct) AS breach_pct, printf('%.1f%%', fac_pct) AS fac_pct,
    printf('%.2f%%', zrto_pct) AS zrto_pct, printf('%.1f%%', COLUMNS('(conv|share)_pct')),
    rank() OVER (ORDER BY graded.volume DESC) AS volume_rank, COLUMNS('_band$')
FROM graded
JOIN {{grades_by_group}} USING (g)
