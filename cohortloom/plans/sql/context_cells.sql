-- uses: body_mass_index, blood_pressure_means, community_indicators, cohort_demographics
SELECT patient_num, 'vital' AS block, feature, value
FROM (UNPIVOT body_mass_index ON COLUMNS(* EXCLUDE patient_num) INTO NAME feature VALUE value)
UNION ALL
SELECT patient_num, 'vital', feature, value
FROM (UNPIVOT blood_pressure_means ON COLUMNS(* EXCLUDE patient_num) INTO NAME feature VALUE value)
UNION ALL
SELECT patient_num, 'community', feature, value
FROM (UNPIVOT community_indicators ON COLUMNS(* EXCLUDE patient_num) INTO NAME feature VALUE value)
WHERE value <> -100
UNION ALL
SELECT patient_num, 'label', 'outcome', outcome FROM diabetes_cohort
UNION ALL
SELECT patient_num, 'demo', 'age_group', age_group FROM cohort_demographics WHERE age_group IS NOT NULL
UNION ALL
SELECT patient_num, 'demo', attribute || '_' || code, 1
FROM (UNPIVOT cohort_demographics ON sex_cd, race_cd, hispanic_cd, gender_cd INTO NAME attribute VALUE code)
WHERE code <> 'UNK'
