SELECT concept_cd, name_char
FROM concept_dimension
QUALIFY row_number() OVER (PARTITION BY concept_cd ORDER BY concept_path) = 1
