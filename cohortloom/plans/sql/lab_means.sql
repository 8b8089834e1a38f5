-- uses: extract_labs
SELECT patient_num, concept_cd, lab_name, avg(nval_num) AS mean_value, count(*) AS n_results
FROM extract_labs
GROUP BY ALL
