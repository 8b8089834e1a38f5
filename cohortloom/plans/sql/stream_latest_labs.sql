SELECT patient_num, concept_cd, start_date, encounter_num, nval_num,
       count(*) OVER (PARTITION BY patient_num, concept_cd) AS n_results
FROM observation_fact
WHERE concept_cd LIKE 'LOINC%' AND nval_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_num, concept_cd ORDER BY start_date DESC, encounter_num DESC, nval_num DESC
) = 1
