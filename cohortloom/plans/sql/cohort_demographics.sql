-- uses: diabetes_cohort, index_demographics
SELECT * FROM index_demographics SEMI JOIN diabetes_cohort USING (patient_num)
