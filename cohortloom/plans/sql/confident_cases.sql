-- uses: error_classes, feature_completeness
SELECT model_name, patient_num, error_class, probability, coalesce(total_feature_count, 0) AS total_feature_count
FROM error_classes
LEFT JOIN feature_completeness USING (patient_num)
WHERE probability > 0.9 OR probability < 0.1
