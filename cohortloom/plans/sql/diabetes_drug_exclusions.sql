-- uses: medication_features
SELECT *
FROM (
    SELECT patient_num,
           patient_num IN (SELECT patient_num FROM medication_features JOIN diabetes_ingredients USING (ingredient))
               AS before_index,
           patient_num IN (
               SELECT patient_num FROM cohort_facts JOIN drug_code_ingredients USING (concept_cd)
               WHERE listed AND concept_cd LIKE 'RXNORM%' AND outcome = 0 AND start_date > index_start_date
           ) AS after_index
    FROM diabetes_cohort
)
WHERE before_index OR after_index
