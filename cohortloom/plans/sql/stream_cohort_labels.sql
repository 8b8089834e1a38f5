-- uses: diabetes_cohort
SELECT * FROM diabetes_cohort
