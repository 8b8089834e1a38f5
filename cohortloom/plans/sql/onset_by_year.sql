-- uses: diabetes_cohort
SELECT year(first_outcome_date)::INT AS onset_year, count(*) AS n_patients,
       count(*) FILTER (outcome = 1) AS n_within_five_years, count(*) FILTER (outcome = 0) AS n_later
FROM diabetes_cohort
WHERE first_outcome_date IS NOT NULL
GROUP BY ALL
