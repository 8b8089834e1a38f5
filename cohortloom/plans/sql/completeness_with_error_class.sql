-- uses: error_classes, feature_completeness
SELECT c.*, error_class
FROM feature_completeness c
LEFT JOIN (FROM error_classes WHERE model_name = 'boosted_a') USING (patient_num)
