-- uses: drug_code_ingredients
SELECT *, ingredient IN (SELECT ingredient FROM diabetes_ingredients) AS listed
FROM (
    SELECT person_id, 'code' AS method, ingredient
    FROM omop_drug
    JOIN drug_code_ingredients ON concept_cd = concept_code
    UNION
    SELECT person_id, 'name',
           regexp_replace(trim(ancestor_drug_concept_name, ' ' || chr(9) || chr(10) || chr(13)),
                          '[ \t\n\r]*/[ \t\n\r]*', '_', 'g')
    FROM omop_drug
    WHERE ancestor_drug_concept_name IS NOT NULL
)
