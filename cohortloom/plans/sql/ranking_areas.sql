-- uses: roc_pr_curves
SELECT model_name, max(tp) AS n_positive, max(fp) AS n_negative,
       sum((fpr - last_fpr) * (tpr + last_tpr) / 2) AS roc_auc,
       if(n_negative > 0, sum((tpr - last_tpr) * "precision"), NULL) AS average_precision,
       if(n_negative > 0, sum((tpr - last_tpr) * ("precision" + last_precision) / 2), NULL) AS pr_auc
FROM (
    SELECT *, lag(tpr, 1, 0) OVER curve AS last_tpr, lag(fpr, 1, 0) OVER curve AS last_fpr,
           lag("precision", 1, 1) OVER curve AS last_precision
    FROM roc_pr_curves
    WINDOW curve AS (PARTITION BY model_name ORDER BY threshold DESC)
)
GROUP BY model_name
