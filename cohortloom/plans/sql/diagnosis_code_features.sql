-- uses: code_maps_load
-- The feature of every diagnosis code of the warehouse and of the OMOP site.
WITH codes AS (
    SELECT concept_cd, split_part(concept_cd, ':', -1) AS bare
    FROM (
        SELECT concept_cd FROM observation_fact WHERE concept_cd LIKE 'ICD%'
        UNION
        SELECT vocabulary_id || ':' || concept_code FROM omop_condition
    )
), phecodes AS (
    SELECT concept_cd,
           CASE
               WHEN concept_cd LIKE 'ICD10CM:Z%' THEN NULL
               WHEN concept_cd LIKE 'ICD10CM%' THEN ten.target_code
               WHEN concept_cd LIKE 'ICD9CM%' THEN coalesce(v2.target_code, v1.target_code, walked.target_code)
           END AS phecode
    FROM codes
    LEFT JOIN code_maps_load ten ON ten.file_name = 'icd10_phecode' AND ten.source_code = bare
    LEFT JOIN code_maps_load v2 ON v2.file_name = 'icd9_phecode_v2' AND v2.source_code = bare
    LEFT JOIN code_maps_load v1 ON v1.file_name = 'icd9_phecode_v1' AND v1.source_code = bare
    LEFT JOIN code_maps_load walk ON walk.file_name = 'icd9_to_icd10' AND walk.source_code = bare
    LEFT JOIN code_maps_load walked ON walked.file_name = 'icd10_phecode' AND walked.source_code = walk.target_code
)
SELECT concept_cd,
       CASE
           WHEN phecode <> '1010.0' THEN 'phe_' || phecode
           WHEN regexp_matches(concept_cd, '^ICD(9|10)CM') THEN split_part(concept_cd, '.', 1)
           ELSE concept_cd
       END AS feature
FROM phecodes
