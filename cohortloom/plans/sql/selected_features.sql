-- uses: model_table, diabetes_drug_exclusions
SELECT patient_num,
       cell['label outcome']::INT AS outcome,
       cell['demo age_group']::INT AS age_group,
       map_contains(cell, 'med azithromycin')::INT AS azithromycin,
       map_contains(cell, 'med levothyroxine')::INT AS levothyroxine,
       map_contains(cell, 'med acyclovir')::INT AS acyclovir,
       map_contains(cell, 'med ceftriaxone')::INT AS ceftriaxone,
       map_contains(cell, 'dx phe_401.1')::INT AS phe_401_1,
       map_contains(cell, 'dx phe_271.3')::INT AS phe_271_3,
       map_contains(cell, 'dx phe_41.0')::INT AS phe_41_0,
       map_contains(cell, 'dx phe_278.11')::INT AS phe_278_11,
       map_contains(cell, 'dx phe_649.1')::INT AS phe_649_1,
       cell['lab LOINC:2085-9'] AS loinc_2085_9,
       cell['lab LOINC:2345-7'] AS loinc_2345_7,
       cell['lab LOINC:74774-1'] AS loinc_74774_1,
       cell['lab LOINC:27353-2'] AS loinc_27353_2,
       cell['lab LOINC:9318-7'] AS loinc_9318_7,
       cell['lab LOINC:62238-1'] AS loinc_62238_1,
       cell['vital bmi'] AS bmi,
       cell['vital median_diastolic_value'] AS median_diastolic_value,
       cell['community acs_medhhincome'] AS acs_medhhincome,
       cell['community acs_pctcollgrad'] AS acs_pctcollgrad,
       map_contains(cell, 'demo race_cd_02')::INT AS race_cd_02,
       map_contains(cell, 'demo race_cd_05')::INT AS race_cd_05,
       map_contains(cell, 'demo hispanic_cd_Y')::INT AS hispanic_cd_y,
       map_contains(cell, 'demo gender_cd_M')::INT AS gender_cd_m,
       map_contains(cell, 'demo gender_cd_W')::INT AS gender_cd_w
FROM (
    SELECT patient_num, map_from_entries(list((block || ' ' || feature, value))) AS cell
    FROM model_table
    ANTI JOIN diabetes_drug_exclusions USING (patient_num)
    WHERE value <> -100
    GROUP BY patient_num
)
