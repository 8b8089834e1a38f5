-- uses: diabetes_ingredients
-- The ingredient of every drug code of the warehouse and of the OMOP site.
SELECT *, ingredient IN (SELECT ingredient FROM diabetes_ingredients) AS listed
FROM (
    SELECT concept_cd, rxcui, coalesce(ingredient, 'rx_cui:' || rxcui) AS ingredient
    FROM (
        SELECT concept_cd, trim(split_part(concept_cd, ':', -1), ' ' || chr(9) || chr(10) || chr(13)) AS rxcui
        FROM (
            SELECT concept_cd FROM observation_fact WHERE concept_cd LIKE 'RXNORM%'
            UNION
            SELECT concept_code FROM omop_drug WHERE concept_code IS NOT NULL
        )
    )
    LEFT JOIN drug_names USING (rxcui)
)
