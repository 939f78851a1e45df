-- The sellers that are given a segment, with the rates that decide it.
SELECT seller_type, breach_pct, fac_pct, zrto_pct, conv_pct
FROM {{seller_overview}}
WHERE volume >= 100
