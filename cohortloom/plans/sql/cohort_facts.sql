-- uses: diabetes_cohort
SELECT f.* EXCLUDE (observation_blob, import_date), c.index_start_date, c.outcome,
       start_date >= index_start_date - INTERVAL 1 YEAR AND start_date < index_start_date AS in_lookback,
       concept_cd IN (SELECT concept_cd FROM concept_dimension WHERE starts_with(concept_path, '\i2b2\Vitals\H'))
           AS is_height,
       concept_cd IN (SELECT concept_cd FROM concept_dimension WHERE starts_with(concept_path, '\i2b2\SDH\'))
           AND start_date < index_start_date AS is_screening
FROM observation_fact f
JOIN diabetes_cohort c USING (patient_num)
