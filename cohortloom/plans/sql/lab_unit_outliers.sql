-- uses: extract_labs
WITH units AS (
    SELECT concept_cd, units_cd, count(*) AS n, favg(nval_num) AS mean, min(nval_num) AS low, max(nval_num) AS high
    FROM extract_labs
    WHERE units_cd IS NOT NULL
    GROUP BY ALL
), main_units AS (
    SELECT * FROM units
    QUALIFY row_number() OVER (PARTITION BY concept_cd ORDER BY n DESC, units_cd) = 1
        AND sum(n) OVER (PARTITION BY concept_cd) >= 50
)
SELECT concept_cd, u.units_cd, u.n AS n_rows, u.mean AS unit_mean,
       m.units_cd AS main_unit, m.low AS main_min, m.high AS main_max, m.mean AS main_mean,
       u.mean = 0 OR m.mean / u.mean > 10 OR m.mean / u.mean < 0.1 AS far_off
FROM units u
JOIN main_units m USING (concept_cd)
WHERE u.units_cd <> m.units_cd AND (u.mean < m.low OR u.mean > m.high)
