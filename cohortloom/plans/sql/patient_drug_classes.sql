-- uses: extract_medications, drug_code_ingredients
SELECT patient_num,
       coalesce(list_sort(list(DISTINCT class_name) FILTER (class_name IS NOT NULL)), []) AS class_names,
       count(DISTINCT class_name)::INT AS n_classes
FROM extract_medications
JOIN drug_code_ingredients USING (concept_cd)
LEFT JOIN (SELECT rxcui, unnest(drug_classes).class_name AS class_name FROM rx_ingredient) USING (rxcui)
GROUP BY patient_num
