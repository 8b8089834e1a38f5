SELECT concept_cd, count(*) AS n_rows, count(DISTINCT patient_num) AS n_patients,
       count(*) - count(nval_num) AS n_null, min(nval_num) AS min_value, max(nval_num) AS max_value,
       coalesce(list_sort(list(DISTINCT units_cd) FILTER (units_cd IS NOT NULL)), []) AS units
FROM observation_fact
WHERE concept_cd LIKE 'VIT|%'
GROUP BY concept_cd
