-- uses: omop_coded_measurements
SELECT vital, coalesce(unit, '(none)') AS unit, allowed, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons
FROM omop_coded_measurements
WHERE vital IS NOT NULL
GROUP BY 1, 2, 3
