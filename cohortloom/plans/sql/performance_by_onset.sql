-- uses: metrics_by_group
SELECT model_name, group_value AS slice_name, n, accuracy, sensitivity, specificity, roc_auc
FROM metrics_by_group
WHERE attribute = 'onset'
