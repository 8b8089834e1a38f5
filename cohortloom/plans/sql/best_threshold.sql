-- uses: ranking_areas
SELECT model_name, threshold, tpr - fpr AS youden_j, tpr AS sensitivity,
       (n_negative - fp) / n_negative AS specificity, "precision" AS ppv
FROM roc_pr_curves
JOIN ranking_areas USING (model_name)
WHERE n_positive > 0 AND n_negative > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY tp * n_negative - fp * n_positive DESC, threshold DESC) = 1
