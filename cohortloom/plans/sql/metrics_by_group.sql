-- uses: error_classes, patient_groups
-- The ROC area is the Mann-Whitney statistic, from mid-ranks.
SELECT model_name, attribute, group_value, count(*) AS n, count(*) FILTER (outcome = 1) AS n_positive,
       avg((predicted = outcome)::INT) AS accuracy,
       avg(predicted) AS selection_rate,
       avg(predicted) FILTER (outcome = 1) AS sensitivity,
       avg(1 - predicted) FILTER (outcome = 0) AS specificity,
       (sum(mid_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n - n_positive), 0)
           AS roc_auc
FROM (
    SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
    FROM error_classes
    JOIN patient_groups USING (patient_num)
    WINDOW ranking AS (PARTITION BY model_name, attribute, group_value ORDER BY probability)
)
GROUP BY model_name, attribute, group_value
