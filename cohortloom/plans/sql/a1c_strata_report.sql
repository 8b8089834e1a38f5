-- uses: error_classes, cohort_facts
SELECT model_name, stratum,
       count(*) FILTER (error_class = 'TP') AS tp, count(*) FILTER (error_class = 'FP') AS fp,
       count(*) FILTER (error_class = 'FN') AS fn, count(*) FILTER (error_class = 'TN') AS tn,
       (tp + tn) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM error_classes
JOIN (
    SELECT DISTINCT patient_num,
           CASE WHEN nval_num < 5.7 THEN 'normal' WHEN nval_num <= 6.4 THEN 'prediabetic'
                WHEN nval_num > 6.5 THEN 'high' END AS stratum
    FROM cohort_facts
    WHERE in_lookback AND concept_cd IN ('LOINC:4548-4', 'LOINC:4549-2', 'LOINC:17856-6')
) USING (patient_num)
WHERE stratum IS NOT NULL
GROUP BY model_name, stratum
