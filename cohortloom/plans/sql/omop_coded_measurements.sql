SELECT *,
       CASE
           WHEN vital = 'weight' THEN unit IN ('kg', 'lb')
           WHEN vital = 'height' THEN unit = 'in'
           WHEN vital IS NOT NULL THEN unit IN ('mm Hg', 'mm[Hg]', 'mmHg')
       END IS TRUE AS allowed
FROM (
    SELECT person_id, value_as_number AS value, unit_source_value AS unit,
           regexp_replace(measurement_source_value, '^LOINC:', '') AS code,
           CASE
               WHEN code IN ('29463-7', '3141-9', '3142-7', '75292-3', '79348-9', '8350-1', '8351-9') THEN 'weight'
               WHEN code IN ('3137-7', '3138-5', '8302-2', '8306-3', '8308-9') THEN 'height'
               WHEN code IN ('75997-7', '76215-3', '76534-7', '8479-8', '8480-6', '8508-4') THEN 'systolic'
               WHEN code IN ('75995-1', '76213-8', '76535-4', '8462-4', '8496-2') THEN 'diastolic'
           END AS vital
    FROM omop_measurement
)
