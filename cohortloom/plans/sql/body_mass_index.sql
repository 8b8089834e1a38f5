-- uses: cohort_facts
WITH weights AS (
    SELECT patient_num, median(nval_num) AS median_weight
    FROM cohort_facts
    WHERE in_lookback AND concept_cd LIKE 'VIT|WT%' AND nval_num > 65 AND nval_num < 600
    GROUP BY ALL
), heights AS (
    SELECT patient_num, nval_num AS mode_height
    FROM cohort_facts
    WHERE is_height AND nval_num > 36 AND nval_num < 96
    GROUP BY patient_num, nval_num
    QUALIFY row_number() OVER (PARTITION BY patient_num ORDER BY count(*) DESC, nval_num) = 1
)
SELECT patient_num, mode_height, median_weight, median_weight / (mode_height * mode_height) * 703 AS bmi
FROM weights
LEFT JOIN heights USING (patient_num)
WHERE patient_num IN (SELECT patient_num FROM cohort_facts WHERE is_height)
