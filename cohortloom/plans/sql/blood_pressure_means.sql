-- uses: cohort_facts
SELECT patient_num,
       avg(nval_num) FILTER (concept_cd LIKE 'VIT|DIASTOLIC%' AND nval_num > 40 AND nval_num < 160)
           AS median_diastolic_value,
       avg(nval_num) FILTER (concept_cd LIKE 'VIT|SYSTOLIC%' AND nval_num > 60 AND nval_num < 190)
           AS median_systolic_value
FROM cohort_facts
WHERE in_lookback
GROUP BY patient_num
HAVING coalesce(median_diastolic_value, median_systolic_value) IS NOT NULL
