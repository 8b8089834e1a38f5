-- uses: cohort_demographics
-- Every group in which models are evaluated, as (patient, attribute, group_value).
SELECT patient_num, unnest(['race_cd', 'gender_cd', 'age_group']) AS attribute,
       unnest([coalesce(code, 'UNK') FOR code IN [race_cd, gender_cd, age_group::VARCHAR]]) AS group_value
FROM cohort_demographics
UNION ALL
SELECT patient_num, 'full_race', if(race NOT IN ('NI', 'OT', 'UN'), race, 'UNK')
FROM diabetes_cohort
LEFT JOIN (SELECT patient_num, string_split(race_cd, ':')[-1] AS race FROM patient_dimension) USING (patient_num)
UNION ALL
SELECT patient_num, 'onset', slice_name
FROM (
    SELECT patient_num, unnest([
        CASE WHEN elapsed < 1 THEN 'year_1' WHEN elapsed < 5 THEN 'year_' || (floor(elapsed)::INT + 1) END,
        if(outcome = 1 AND april_year BETWEEN 2016 AND 2021, 'period_' || greatest(april_year - 2016, 1), NULL),
        if(outcome = 0 AND first_outcome_date IS NOT NULL, 'late_onset', NULL),
        if(first_outcome_date IS NULL OR april_year < 2019, 'before_cutoff', NULL)
    ]) AS slice_name
    FROM (
        SELECT *, (first_outcome_date::DATE - DATE '2017-04-01') / 365.25 AS elapsed,
               year(first_outcome_date) - (month(first_outcome_date) < 4)::INT AS april_year
        FROM diabetes_cohort
    )
)
WHERE slice_name IS NOT NULL
