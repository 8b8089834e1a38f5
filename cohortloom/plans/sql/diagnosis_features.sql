-- uses: extract_diagnoses, diagnosis_code_features
SELECT DISTINCT patient_num, feature, feature LIKE 'ICD10CM:Z%' AS is_z
FROM extract_diagnoses
JOIN diagnosis_code_features USING (concept_cd)
