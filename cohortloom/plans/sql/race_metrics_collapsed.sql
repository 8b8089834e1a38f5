-- uses: metrics_by_group
SELECT model_name, if(group_value IN ('06', '07', 'UNK'), 'collapsed', group_value) AS race,
       sum(n)::BIGINT AS n, sum(n_positive)::BIGINT AS n_positive,
       avg(sensitivity) AS sensitivity, avg(specificity) AS specificity, avg(roc_auc) AS roc_auc
FROM metrics_by_group
WHERE attribute = 'full_race'
GROUP BY ALL
