-- uses: screened_by_load, diabetes_cohort
SELECT patient_num,
       CASE
           WHEN o.patient_num IS NULL THEN 'inserted'
           WHEN n.patient_num IS NULL THEN 'deleted'
           WHEN o.first_outcome_date IS DISTINCT FROM n.first_outcome_date THEN 'updated'
           ELSE 'unchanged'
       END AS change_type,
       o.outcome AS old_outcome, n.outcome AS new_outcome,
       o.first_outcome_date AS old_first_outcome_date, n.first_outcome_date AS new_first_outcome_date
FROM (SELECT * FROM screened_by_load WHERE loads = 'early' AND broken_rule IS NULL) o
FULL JOIN diabetes_cohort n USING (patient_num)
