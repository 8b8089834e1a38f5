-- uses: diabetes_cohort
WITH later AS (
    SELECT patient_num, encounter_num,
           1 + len([k FOR k IN [1, 2, 3, 4, 5] IF start_date > index_start_date + to_years(k)]) AS followup_year
    FROM observation_fact
    JOIN diabetes_cohort USING (patient_num)
    WHERE start_date > index_start_date
)
SELECT patient_num, outcome, count(DISTINCT encounter_num) AS encounter_count,
       count(DISTINCT encounter_num) FILTER (followup_year = 1) AS year_1,
       count(DISTINCT encounter_num) FILTER (followup_year = 2) AS year_2,
       count(DISTINCT encounter_num) FILTER (followup_year = 3) AS year_3,
       count(DISTINCT encounter_num) FILTER (followup_year = 4) AS year_4,
       count(DISTINCT encounter_num) FILTER (followup_year = 5) AS year_5
FROM diabetes_cohort
LEFT JOIN later USING (patient_num)
GROUP BY ALL
