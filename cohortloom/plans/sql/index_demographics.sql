-- uses: index_patients
SELECT patient_num,
       if(sex IN ('NI', 'OT', 'UN'), 'UNK', sex) AS sex_cd,
       if(race IN ('06', '07', 'NI', 'OT', 'UN'), 'UNK', race) AS race_cd,
       if(hispanic IN ('NI', 'R', 'UN'), 'UNK', hispanic) AS hispanic_cd,
       if(gender IN ('NI', 'OT', 'UN'), 'UNK', gender) AS gender_cd,
       ['18-34', '35-44', '45-54', '55-64', '65-74', '75_older'][age_group + 1] AS age_band,
       age_group
FROM (
    SELECT patient_num,
           string_split(sex_cd, ':')[-1] AS sex, string_split(race_cd, ':')[-1] AS race,
           string_split(hispanic_cd, ':')[-1] AS hispanic, string_split(gender_cd, ':')[-1] AS gender,
           CASE
               WHEN age_at_encounter_date < 35 THEN 0
               WHEN age_at_encounter_date > 74 THEN 5
               ELSE (age_at_encounter_date - 25) // 10
           END AS age_group
    FROM index_patients
    LEFT JOIN patient_dimension USING (patient_num)
)
