-- uses: extract_labs
SELECT patient_num, concept_cd, encounter_num, start_date, lab_name, nval_num, units_cd
FROM extract_labs
QUALIFY row_number() OVER (
    PARTITION BY patient_num, concept_cd
    ORDER BY start_date DESC, encounter_num DESC, nval_num DESC, units_cd DESC NULLS LAST
) = 1
