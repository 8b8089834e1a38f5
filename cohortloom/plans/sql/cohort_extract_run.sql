-- uses: patients_with_data, community_rows
SELECT 'cohort' AS extract_name, count(*) AS n_rows, count(DISTINCT patient_num) AS n_patients FROM diabetes_cohort
UNION ALL SELECT 'diagnoses', count(*), count(DISTINCT patient_num) FROM extract_diagnoses
UNION ALL SELECT 'medications', count(*), count(DISTINCT patient_num) FROM extract_medications
UNION ALL SELECT 'labs', count(*), count(DISTINCT patient_num) FROM extract_labs
UNION ALL SELECT 'any_data', count(*), count(*) FROM patients_with_data
UNION ALL SELECT 'demographics', count(*), count(*) FROM patient_dimension JOIN diabetes_cohort USING (patient_num)
UNION ALL SELECT 'vitals', count(*), count(DISTINCT patient_num) FROM cohort_facts
          WHERE in_lookback AND regexp_matches(concept_cd, '^VIT\|(BMI|DIASTOLIC|SYSTOLIC|WT)')
UNION ALL SELECT 'tobacco', count(*), count(DISTINCT patient_num) FROM cohort_facts
          WHERE in_lookback AND regexp_matches(concept_cd, '^VIT\|(SMK|TOB)')
UNION ALL SELECT 'height', count(*), count(DISTINCT patient_num) FROM cohort_facts WHERE is_height
UNION ALL SELECT 'screening', count(*), count(DISTINCT patient_num) FROM cohort_facts WHERE is_screening
UNION ALL SELECT 'community', count(*), count(DISTINCT patient_num) FROM community_rows
