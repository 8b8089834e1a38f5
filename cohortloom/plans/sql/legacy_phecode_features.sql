-- uses: standardised_diagnoses
SELECT patient_num, coalesce(target_code, concept_cd) AS feature, count(*) AS n_rows
FROM standardised_diagnoses
LEFT JOIN code_maps_load ON file_name = 'icd10_phecode' AND source_code = standard_code
GROUP BY ALL
