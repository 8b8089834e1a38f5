-- uses: followup_encounters
SELECT patient_num, age_at_encounter_date AS age, encounter_count,
       CASE
           WHEN year_5 > 0 THEN 5 WHEN year_4 > 0 THEN 4 WHEN year_3 > 0 THEN 3
           WHEN year_2 > 0 THEN 2 WHEN year_1 > 0 THEN 1 ELSE 0
       END AS last_year
FROM followup_encounters
JOIN diabetes_cohort USING (patient_num, outcome)
WHERE outcome = 0
