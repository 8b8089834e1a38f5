-- uses: index_patients, diabetes_facts
-- Every index patient twice: judged on the loads before 2020, and on all loads.
SELECT i.loads, i.patient_num, i.index_start_date,
       min(f.start_date) FILTER (f.kind = 'onset') AS first_outcome_date,
       i.age_at_encounter_date,
       coalesce(first_outcome_date <= i.index_start_date + INTERVAL 5 YEAR, false)::INT AS outcome,
       p.death_date, p.zip_cd,
       CASE
           WHEN first_outcome_date <= i.index_start_date THEN 1
           WHEN bool_or(f.kind = 'other' AND f.start_date <= i.index_start_date) THEN 2
           WHEN bool_or(f.kind = 'type1') THEN 3
           WHEN p.death_date IS NOT NULL AND NOT coalesce(p.death_date > first_outcome_date, false) THEN 4
       END AS broken_rule
FROM (SELECT *, unnest(['early', 'all']) AS loads FROM index_patients) i
LEFT JOIN patient_dimension p ON p.patient_num = i.patient_num
LEFT JOIN (
    SELECT *, 'all' AS loads FROM diabetes_facts
    UNION ALL
    SELECT *, 'early' FROM diabetes_facts WHERE import_date < TIMESTAMP '2020-01-01'
) f ON f.patient_num = i.patient_num AND f.loads = i.loads
GROUP BY i.loads, i.patient_num, i.index_start_date, i.age_at_encounter_date, p.death_date, p.zip_cd
