-- uses: extract_medications, drug_code_ingredients
SELECT coalesce(concept_cd, 'ALL') AS concept_cd, medication_name, count(*) AS n_rows,
       count(DISTINCT patient_num) FILTER (outcome = 0) AS n_negative,
       count(DISTINCT patient_num) FILTER (outcome = 1) AS n_positive
FROM extract_medications
JOIN drug_code_ingredients USING (concept_cd)
JOIN diabetes_cohort USING (patient_num)
WHERE ingredient = 'metformin'
GROUP BY GROUPING SETS ((concept_cd, medication_name), ())
