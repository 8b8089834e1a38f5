-- uses: omop_transformed, omop_ingredient_flags, omop_diagnosis_flags, omop_lab_medians
SELECT person_id, outcome, age_group,
       if('azithromycin' IN drugs, 1, 0) AS azithromycin,
       if('levothyroxine' IN drugs, 1, 0) AS levothyroxine,
       if('acyclovir' IN drugs, 1, 0) AS acyclovir,
       if('ceftriaxone' IN drugs, 1, 0) AS ceftriaxone,
       if('phe_401.1' IN conditions, 1, 0) AS phe_401_1,
       if('phe_271.3' IN conditions, 1, 0) AS phe_271_3,
       if('phe_41.0' IN conditions, 1, 0) AS phe_41_0,
       if('phe_278.11' IN conditions, 1, 0) AS phe_278_11,
       labs['LOINC:2085-9'] AS loinc_2085_9,
       labs['LOINC:2345-7'] AS loinc_2345_7,
       labs['LOINC:74774-1'] AS loinc_74774_1,
       labs['LOINC:27353-2'] AS loinc_27353_2,
       labs['LOINC:9318-7'] AS loinc_9318_7,
       labs['LOINC:62238-1'] AS loinc_62238_1,
       mode_height, bmi, median_diastolic_value, acs_medhhincome, acs_pctcollgrad,
       (race_cd = '02')::INT AS race_cd_02,
       (race_cd = '05')::INT AS race_cd_05,
       (hispanic_cd = 'Y')::INT AS hispanic_cd_y,
       (sex_cd = 'M')::INT AS gender_cd_m,
       (sex_cd = 'F')::INT AS gender_cd_w,
       labs['LOINC:4548-4'] AS loinc_4548_4,
       labs['LOINC:17856-6'] AS loinc_17856_6
FROM omop_transformed
LEFT JOIN (
    SELECT person_id, list(ingredient) AS drugs, bool_or(listed) AS treated
    FROM omop_ingredient_flags WHERE method = 'code' GROUP BY ALL
) USING (person_id)
LEFT JOIN (SELECT person_id, list(feature) AS conditions FROM omop_diagnosis_flags GROUP BY ALL) USING (person_id)
LEFT JOIN (
    SELECT person_id, map_from_entries(list((lab_code, median_value))) AS labs FROM omop_lab_medians GROUP BY ALL
) USING (person_id)
WHERE treated IS NOT TRUE
