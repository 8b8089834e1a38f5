-- uses: extract_labs, code_maps_load
SELECT concept_cd, count(patient_num) AS n_results, count(DISTINCT patient_num) AS n_patients
FROM (SELECT 'LOINC:' || source_code AS concept_cd FROM code_maps_load WHERE file_name = 'expert_labs')
LEFT JOIN extract_labs USING (concept_cd)
GROUP BY concept_cd
