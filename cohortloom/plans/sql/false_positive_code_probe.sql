-- uses: error_classes
SELECT model_name, patient_num, concept_cd, start_date
FROM error_classes
JOIN observation_fact USING (patient_num)
WHERE error_class = 'FP' AND (regexp_matches(concept_cd, '^ICD10CM:E1[01]') OR concept_cd = 'ICD10CM:O24.429')
