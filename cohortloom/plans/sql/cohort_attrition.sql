-- uses: patients_with_data, model_table, diabetes_drug_exclusions
WITH fates AS (
    SELECT CASE
               WHEN broken_rule IS NOT NULL THEN broken_rule
               WHEN patient_num NOT IN (SELECT patient_num FROM patients_with_data) THEN 5
               WHEN patient_num NOT IN (SELECT patient_num FROM model_table) THEN 6
               WHEN before_index THEN 7
               WHEN after_index THEN 8
               ELSE 9
           END AS fate
    FROM screened_by_load
    LEFT JOIN diabetes_drug_exclusions USING (patient_num)
    WHERE loads = 'all'
)
SELECT step, step_name,
       (SELECT count(*) FROM fates WHERE fate = step) AS n_removed,
       (SELECT count(*) FROM fates WHERE fate > step) AS n_remaining
FROM (VALUES (0, 'index_patients'), (1, 'prior_onset'), (2, 'other_diabetes'), (3, 'type1_or_gestational'),
             (4, 'death'), (5, 'no_data'), (6, 'no_kept_feature'), (7, 'drug_before_index'), (8, 'drug_after_index')
) steps(step, step_name)
