-- uses: cohort_facts
SELECT DISTINCT patient_num, concept_cd
FROM cohort_facts
WHERE in_lookback AND regexp_matches(concept_cd, '^VIT\|(SMK|TOB)')
