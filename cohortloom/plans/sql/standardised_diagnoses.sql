-- uses: extract_diagnoses, code_maps_load
SELECT patient_num, concept_cd,
       CASE
           WHEN concept_cd LIKE 'ICD10CM%' THEN bare
           WHEN concept_cd LIKE 'ICD9CM%' THEN coalesce(target_code, 'ICD9CM:' || replace(bare, '.', ''))
           ELSE concept_cd
       END AS standard_code
FROM (SELECT *, split_part(concept_cd, ':', -1) AS bare FROM extract_diagnoses)
LEFT JOIN code_maps_load ON file_name = 'icd9_to_icd10' AND source_code = bare
