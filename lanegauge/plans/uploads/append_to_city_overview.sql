WITH appended AS MATERIALIZED {{upload_append}}
SELECT destination_city, earlier.volume AS volume_before, later.* EXCLUDE (destination_city)
FROM (WITH metric_rows AS (FROM appended) SELECT * FROM {{city_rates}}) later
LEFT JOIN {{city_rates}} earlier USING (destination_city)
