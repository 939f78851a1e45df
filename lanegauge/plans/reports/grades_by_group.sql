-- The grades of the report in "graded", whose rows are told apart by their column g.
SELECT g, if(volume = 0, 'none', 'active') AS volume_band,
    CASE WHEN breach_pct = 0 THEN 'none' WHEN breach_pct > 10 THEN 'bad'
         WHEN breach_pct > 5 THEN 'warn' ELSE 'good' END AS breach_band,
    CASE WHEN fac_pct = 0 THEN 'none' WHEN fac_pct < 50 THEN 'bad'
         WHEN fac_pct < 70 THEN 'warn' ELSE 'good' END AS fac_band,
    CASE WHEN zrto_pct = 0 THEN 'none' WHEN zrto_pct > 3 THEN 'bad'
         WHEN zrto_pct > 1.5 THEN 'warn' ELSE 'good' END AS zrto_band,
    CASE WHEN COLUMNS('(.*conv)_pct') = 0 THEN 'none' WHEN COLUMNS('(.*conv)_pct') < 50 THEN 'bad'
         WHEN COLUMNS('(.*conv)_pct') < 70 THEN 'warn' ELSE 'good' END AS "\1_band"
FROM graded
