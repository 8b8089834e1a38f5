-- uses: standardised_diagnoses
SELECT DISTINCT patient_num, if(standard_code LIKE 'ICD9%', standard_code, left(standard_code, 3)) AS category
FROM standardised_diagnoses
WHERE standard_code <> ''
