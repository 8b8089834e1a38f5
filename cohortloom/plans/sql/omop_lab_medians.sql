-- uses: omop_coded_measurements, model_lab_units
SELECT person_id, lab_code, median(value) AS median_value
FROM omop_coded_measurements
JOIN model_lab_units ON lab_code = 'LOINC:' || code
WHERE value IS NOT NULL AND (required_unit IS NULL OR unit = required_unit)
GROUP BY ALL
