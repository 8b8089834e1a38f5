-- uses: cohort_facts
SELECT patient_num, encounter_num, start_date, concept_cd
FROM cohort_facts
WHERE in_lookback AND concept_cd LIKE 'ICD%' AND NOT regexp_matches(concept_cd, '^(ICD10CM:E11|ICD9CM:250)')
