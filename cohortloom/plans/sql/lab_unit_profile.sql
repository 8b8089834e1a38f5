SELECT concept_cd, coalesce(units_cd, '(none)') AS units_cd, count(*) AS n_rows,
       count(DISTINCT patient_num) AS n_patients,
       min(nval_num) AS min_value, max(nval_num) AS max_value, avg(nval_num) AS mean_value,
       count(*) / sum(count(*)) OVER (PARTITION BY concept_cd) AS share
FROM observation_fact
WHERE concept_cd LIKE 'LOINC%' AND nval_num IS NOT NULL
GROUP BY 1, 2
