-- uses: extract_diagnoses, extract_medications, extract_labs
SELECT patient_num FROM extract_diagnoses
UNION SELECT patient_num FROM extract_medications
UNION SELECT patient_num FROM extract_labs
