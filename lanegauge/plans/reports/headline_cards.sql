SELECT format('{:,}', volume) AS volume,
    printf('%.1f%%', breach_pct) AS breach_pct, printf('%.1f%%', fac_pct) AS fac_pct,
    printf('%.2f%%', zrto_pct) AS zrto_pct, printf('%.1f%%', conv_pct) AS conv_pct
FROM {{dashboard_headline}}
