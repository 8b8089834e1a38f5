-- uses: diagnosis_code_features
SELECT DISTINCT person_id, feature
FROM omop_condition
JOIN diagnosis_code_features ON concept_cd = vocabulary_id || ':' || concept_code
