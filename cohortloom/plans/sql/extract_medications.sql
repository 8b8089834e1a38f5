-- uses: cohort_facts, concept_names
SELECT patient_num, encounter_num, start_date, concept_cd, name_char AS medication_name,
       rx_dose_ordered, rx_dose_ordered_unit, rx_quantity
FROM cohort_facts
JOIN concept_names USING (concept_cd)
WHERE (in_lookback OR start_date = index_start_date) AND concept_cd LIKE 'RXNORM%'
