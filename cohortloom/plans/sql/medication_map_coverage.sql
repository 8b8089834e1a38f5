-- uses: extract_medications, drug_code_ingredients
SELECT CASE
           WHEN known.rxcui IS NULL THEN 'unknown_code'
           WHEN named.rxcui IS NULL THEN 'no_ingredient'
           WHEN list_count(known.ingredients) = 1 THEN 'single_ingredient'
           ELSE 'combination'
       END AS status,
       count(*) AS n_rows, count(DISTINCT codes.rxcui) AS n_codes, count(DISTINCT named.ingredient) AS n_ingredients
FROM extract_medications
JOIN drug_code_ingredients codes USING (concept_cd)
LEFT JOIN rx_ingredient known ON known.rxcui = codes.rxcui
LEFT JOIN drug_names named ON named.rxcui = codes.rxcui
GROUP BY ALL
