-- uses: extract_medications, drug_code_ingredients
SELECT DISTINCT patient_num, ingredient
FROM extract_medications
JOIN drug_code_ingredients USING (concept_cd)
