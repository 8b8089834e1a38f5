-- uses: extract_labs
SELECT patient_num, concept_cd, lab_name,
       last(nval_num ORDER BY start_date, encounter_num, nval_num) AS latest_value,
       first(nval_num ORDER BY start_date, encounter_num, nval_num) AS oldest_value,
       avg(nval_num) AS mean_value
FROM extract_labs
GROUP BY ALL
