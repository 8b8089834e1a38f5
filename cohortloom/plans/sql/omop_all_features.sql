-- uses: omop_transformed, omop_ingredient_flags, omop_diagnosis_flags
WITH results AS (
    SELECT * FROM omop_coded_measurements WHERE vital IS NULL AND code IS NOT NULL AND value IS NOT NULL
), units AS (
    SELECT code, unit, count(*) AS n, favg(value) AS mean, min(value) AS low, max(value) AS high
    FROM results
    WHERE unit IS NOT NULL
    GROUP BY ALL
), main_units AS (
    SELECT * FROM units
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, unit) = 1 AND sum(n) OVER (PARTITION BY code) >= 50
), outliers AS (
    SELECT code, u.unit FROM units u JOIN main_units m USING (code)
    WHERE u.unit <> m.unit AND (u.mean < m.low OR u.mean > m.high)
), cells AS (
    SELECT person_id, 'med' AS block, ingredient AS feature, 1::DOUBLE AS value
    FROM omop_ingredient_flags WHERE method = 'name'
    UNION ALL
    SELECT person_id, 'dx', feature, 1 FROM omop_diagnosis_flags
    UNION ALL
    SELECT person_id, 'lab', 'LOINC:' || code, median(value)
    FROM results ANTI JOIN outliers USING (code, unit) GROUP BY person_id, code
    UNION ALL
    SELECT person_id,
           CASE
               WHEN feature = 'outcome' THEN 'label' WHEN feature = 'age_group' THEN 'demo'
               WHEN feature LIKE 'acs%' THEN 'community' ELSE 'vital'
           END,
           feature, value
    FROM (
        UNPIVOT omop_transformed ON COLUMNS(* EXCLUDE (person_id, zip5, sex_cd, race_cd, hispanic_cd))
        INTO NAME feature VALUE value
    )
    UNION ALL
    SELECT person_id, 'demo', attribute || '_' || code, 1
    FROM (UNPIVOT omop_demographics ON sex_cd, race_cd, hispanic_cd INTO NAME attribute VALUE code)
    WHERE code <> 'UNK'
)
SELECT *
FROM cells
SEMI JOIN omop_transformed USING (person_id)
WHERE person_id NOT IN (SELECT person_id FROM omop_ingredient_flags WHERE method = 'name' AND listed)
