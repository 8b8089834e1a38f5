-- uses: index_demographics, drug_code_ingredients, diagnosis_code_features, model_lab_units
WITH exported AS (
    SELECT patient_num, concept_cd, nval_num, ingredient, listed, feature,
           if(nval_num IS NOT NULL AND (required_unit IS NULL OR units_cd = required_unit), lab_code, NULL) AS lab
    FROM observation_fact
    JOIN index_patients USING (patient_num)
    LEFT JOIN (SELECT * FROM drug_code_ingredients WHERE concept_cd LIKE 'RXNORM%') USING (concept_cd)
    LEFT JOIN (SELECT * FROM diagnosis_code_features WHERE concept_cd LIKE 'ICD%') USING (concept_cd)
    LEFT JOIN model_lab_units ON lab_code = concept_cd
    WHERE start_date >= index_start_date - INTERVAL 1 YEAR AND start_date < index_start_date
), heights AS (
    SELECT patient_num, nval_num AS height
    FROM exported
    WHERE concept_cd LIKE 'VIT|HT%' AND nval_num > 36 AND nval_num < 96
    GROUP BY patient_num, nval_num
    QUALIFY row_number() OVER (PARTITION BY patient_num ORDER BY count(*) DESC, nval_num) = 1
), body AS (
    SELECT patient_num, height, median(nval_num) / (height * height) * 703 AS mass_index
    FROM exported
    JOIN heights USING (patient_num)
    WHERE concept_cd LIKE 'VIT|WT%' AND nval_num > 65 AND nval_num < 600
    GROUP BY patient_num, height
), areas AS (
    SELECT patient_num, avg(fact) FILTER (indicator = 'ACS_MedHHIncome') AS income,
           avg(fact) FILTER (indicator = 'ACS_pctCollGrad') AS college
    FROM patient_dimension
    JOIN zcta_cvs ON zcta = zip_cd AND period = '2016-2020'
    GROUP BY patient_num
)
SELECT patient_num, age_group,
       max(if(ingredient = 'azithromycin', 1, 0)) AS azithromycin,
       max(if(ingredient = 'levothyroxine', 1, 0)) AS levothyroxine,
       max(if(ingredient = 'acyclovir', 1, 0)) AS acyclovir,
       max(if(ingredient = 'ceftriaxone', 1, 0)) AS ceftriaxone,
       max(if(feature = 'phe_401.1', 1, 0)) AS phe_401_1,
       max(if(feature = 'phe_271.3', 1, 0)) AS phe_271_3,
       max(if(feature = 'phe_41.0', 1, 0)) AS phe_41_0,
       max(if(feature = 'phe_278.11', 1, 0)) AS phe_278_11,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:2085-9'), -100) AS loinc_2085_9,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:2345-7'), -100) AS loinc_2345_7,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:74774-1'), -100) AS loinc_74774_1,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:27353-2'), -100) AS loinc_27353_2,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:9318-7'), -100) AS loinc_9318_7,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:62238-1'), -100) AS loinc_62238_1,
       coalesce(height, -100) AS mode_height,
       coalesce(mass_index, -100) AS bmi,
       coalesce(avg(nval_num) FILTER (concept_cd LIKE 'VIT|DIASTOLIC%' AND nval_num > 40 AND nval_num < 160), -100)
           AS median_diastolic_value,
       coalesce(income, -100) AS acs_medhhincome,
       coalesce(college, -100) AS acs_pctcollgrad,
       if(race_cd = '02', 1, 0) AS race_cd_02,
       if(race_cd = '05', 1, 0) AS race_cd_05,
       if(hispanic_cd = 'Y', 1, 0) AS hispanic_cd_y,
       if(gender_cd = 'M', 1, 0) AS gender_cd_m,
       if(gender_cd = 'W', 1, 0) AS gender_cd_w,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:4548-4'), -100) AS loinc_4548_4,
       coalesce(median(nval_num) FILTER (lab = 'LOINC:17856-6'), -100) AS loinc_17856_6
FROM exported
JOIN index_demographics USING (patient_num)
LEFT JOIN body USING (patient_num)
LEFT JOIN areas USING (patient_num)
GROUP BY ALL
HAVING count(coalesce(ingredient, feature, lab)) > 0 AND count(*) FILTER (listed) = 0
