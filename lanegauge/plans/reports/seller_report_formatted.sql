SELECT seller_type,
    if(volume < 0, '-', '') || format('{:,}', round_even(abs(volume), 0)::BIGINT) AS volume,
    printf('%.1f%%', breach_pct) AS breach_pct, printf('%.1f%%', fac_pct) AS fac_pct,
    printf('%.2f%%', zrto_pct) AS zrto_pct, printf('%.1f%%', COLUMNS('(conv|share)_pct'))
FROM {{seller_overview}}
