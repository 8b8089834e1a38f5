-- uses: outcome_free_followup
SELECT last_year, count(patient_num) AS n_patients
FROM (SELECT unnest([0, 1, 2, 3, 4, 5]) AS last_year)
LEFT JOIN outcome_free_followup USING (last_year)
GROUP BY ALL
