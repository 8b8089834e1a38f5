-- uses: cohort_facts, concept_names
SELECT patient_num, encounter_num, start_date, concept_cd, name_char AS lab_name, nval_num, units_cd
FROM cohort_facts
JOIN concept_names USING (concept_cd)
WHERE in_lookback AND nval_num IS NOT NULL AND concept_cd LIKE 'LOINC%'
  AND concept_cd NOT IN ('LOINC:4548-4', 'LOINC:4549-2', 'LOINC:17856-6')
