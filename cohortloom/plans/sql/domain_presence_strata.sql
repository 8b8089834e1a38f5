-- uses: extract_diagnoses, extract_medications, extract_labs, cohort_demographics
SELECT patient_num, outcome, presence, concat_ws('_', age_band, presence) AS stratum
FROM (
    SELECT *, concat(
        (patient_num IN (SELECT patient_num FROM extract_diagnoses))::INT,
        (patient_num IN (SELECT patient_num FROM extract_medications))::INT,
        (patient_num IN (SELECT patient_num FROM extract_labs))::INT
    ) AS presence
    FROM diabetes_cohort
    JOIN cohort_demographics USING (patient_num)
)
