-- uses: medication_features, diagnosis_features, lab_features
SELECT patient_num, 'med' AS block, ingredient AS feature, 1::DOUBLE AS value, 'usual' AS kind FROM medication_features
UNION ALL SELECT patient_num, 'dx', feature, 1, if(is_z, 'z_code', 'usual') FROM diagnosis_features
UNION ALL SELECT patient_num, 'lab', concept_cd, median_value, if(is_expert, 'usual', 'other_lab') FROM lab_features
