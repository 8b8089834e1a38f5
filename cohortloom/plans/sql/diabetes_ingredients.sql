-- uses: drug_names, code_maps_load
SELECT DISTINCT ingredient
FROM drug_names
JOIN code_maps_load ON file_name = 'diabetes_drugs' AND source_code = rxcui
