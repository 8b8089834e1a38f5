WITH profiles AS (
    SELECT 'observation_fact' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM observation_fact
    UNION ALL BY NAME
    SELECT 'index_visit' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM index_visit
    UNION ALL BY NAME
    SELECT 'patient_dimension' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM patient_dimension
    UNION ALL BY NAME
    SELECT 'concept_dimension' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM concept_dimension
    UNION ALL BY NAME
    SELECT 'zcta_cvs' AS table_name, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM zcta_cvs
)
SELECT table_name, column_name, counts[1] AS n_rows, counts[1] - counts[2] AS n_null, counts[3] AS n_distinct
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE counts)
