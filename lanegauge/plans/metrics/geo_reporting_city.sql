SELECT geo_key, pincode, city,
    CASE WHEN city IN ('ALVORIK', 'BRENDAVO', 'CASMURE', 'DORVANEK', 'ELTHORA') THEN 'METRO'
         ELSE city_combined END AS destination_city
FROM geo
