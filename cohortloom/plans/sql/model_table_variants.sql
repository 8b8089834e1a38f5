-- uses: model_table, icd_category_features, screening_answers
WITH kept AS (
    SELECT variant, patient_num, block, feature
    FROM (
        SELECT 'with_z' AS variant, * FROM candidate_cells WHERE kind <> 'other_lab'
        UNION ALL SELECT 'all_labs', * FROM candidate_cells WHERE kind <> 'z_code'
        UNION ALL SELECT 'icd_category', * FROM candidate_cells WHERE kind = 'usual' AND block <> 'dx'
        UNION ALL SELECT 'icd_category', patient_num, 'dx', category, 1, 'usual' FROM icd_category_features
    )
    QUALIFY count(*) OVER (PARTITION BY variant, block, feature) > 50
), cells AS (
    SELECT * FROM kept
    UNION ALL
    SELECT variant, patient_num, block, feature
    FROM context_cells JOIN (SELECT DISTINCT variant, patient_num FROM kept) USING (patient_num)
    UNION ALL
    SELECT 'core', patient_num, block, feature FROM model_table WHERE block NOT IN ('vital', 'community')
    UNION ALL
    SELECT 'screening', patient_num, block, feature
    FROM model_table WHERE patient_num IN (SELECT patient_num FROM cohort_facts WHERE is_screening)
    UNION ALL
    SELECT 'screening', patient_num, 'screening', concept_cd || '_' || if(answer = 0, 0, answer)
    FROM screening_answers SEMI JOIN model_table USING (patient_num)
)
SELECT variant, block, count(DISTINCT patient_num) AS n_patients, count(DISTINCT feature) AS n_features,
       count(*) AS n_cells
FROM cells
GROUP BY ALL
