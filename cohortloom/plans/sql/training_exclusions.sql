-- uses: selected_features, outcome_free_followup, feature_completeness
SELECT patient_num, s.outcome,
       coalesce(encounter_count = 0, false) AS no_followup,
       coalesce(age > 50 AND last_year IN (1, 2), false) AS early_dropout,
       total_feature_count = 1 AND c.bmi IS NULL AND median_systolic_value IS NULL AS sparse_record
FROM selected_features s
JOIN feature_completeness c USING (patient_num)
LEFT JOIN outcome_free_followup USING (patient_num)
