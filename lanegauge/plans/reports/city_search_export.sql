SELECT * FROM {{city_rates}}
WHERE regexp_matches(upper(destination_city), '^PORT|V.RN')
