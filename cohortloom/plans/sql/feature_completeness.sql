-- uses: candidate_cells, cohort_demographics, body_mass_index, blood_pressure_means
SELECT counts.*, outcome, age_at_encounter_date, sex_cd, race_cd, hispanic_cd, gender_cd, bmi,
       median_diastolic_value, median_systolic_value
FROM (
    SELECT patient_num,
           count(*) FILTER (block = 'lab') AS lab_feature_count,
           count(*) FILTER (block = 'med') AS med_feature_count,
           count(*) FILTER (block = 'dx') AS dx_feature_count,
           count(*) AS total_feature_count
    FROM candidate_cells
    WHERE kind <> 'other_lab'
    GROUP BY patient_num
) counts
JOIN diabetes_cohort USING (patient_num)
JOIN cohort_demographics USING (patient_num)
LEFT JOIN body_mass_index USING (patient_num)
LEFT JOIN blood_pressure_means USING (patient_num)
