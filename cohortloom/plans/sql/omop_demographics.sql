SELECT person_id,
       if(sex_cd IN ('F', 'M'), sex_cd, 'UNK') AS sex_cd,
       CASE race_cd
           WHEN 'American Indian or Alaska Native' THEN '01'
           WHEN 'Asian' THEN '02'
           WHEN 'Black or African American' THEN '03'
           WHEN 'Native Hawaiian or Other Pacific Islander' THEN '04'
           WHEN 'White' THEN '05'
           ELSE 'UNK'
       END AS race_cd,
       CASE hispanic_cd WHEN 'Hispanic or Latino' THEN 'Y' WHEN 'Not Hispanic or Latino' THEN 'N' ELSE 'UNK' END
           AS hispanic_cd,
       CASE WHEN age_at_index < 35 THEN 0 WHEN age_at_index > 74 THEN 5 ELSE (age_at_index - 25) // 10 END AS age_group
FROM omop_person
