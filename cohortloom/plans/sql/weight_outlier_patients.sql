SELECT patient_num, count(*) AS n_weights, avg(nval_num) AS mean_value,
       min(nval_num) AS min_value, max(nval_num) AS max_value
FROM observation_fact
WHERE concept_cd LIKE 'VIT|WT%' AND nval_num IS NOT NULL
GROUP BY patient_num
HAVING n_weights > 2 AND max_value - mean_value > 50.000001
