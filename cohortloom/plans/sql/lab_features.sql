-- uses: lab_unit_outliers, code_maps_load
SELECT patient_num, concept_cd, median(nval_num) AS median_value,
       concept_cd IN (SELECT 'LOINC:' || source_code FROM code_maps_load WHERE file_name = 'expert_labs') AS is_expert
FROM extract_labs
ANTI JOIN lab_unit_outliers USING (concept_cd, units_cd)
GROUP BY patient_num, concept_cd
