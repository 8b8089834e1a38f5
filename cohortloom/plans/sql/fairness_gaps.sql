-- uses: metrics_by_group
SELECT model_name, attribute, count(*)::INT AS n_groups,
       max(selection_rate) - min(selection_rate) AS parity_difference,
       min(selection_rate) / nullif(max(selection_rate), 0) AS parity_ratio,
       greatest(max(sensitivity) - min(sensitivity), max(1 - specificity) - min(1 - specificity)) AS odds_difference
FROM metrics_by_group
WHERE attribute IN ('race_cd', 'gender_cd')
GROUP BY ALL
