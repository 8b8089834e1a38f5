-- uses: site_scores
SELECT model_name, count(*) AS n,
       count(*) FILTER (error_class = 'TP') AS tp, count(*) FILTER (error_class = 'FP') AS fp,
       count(*) FILTER (error_class = 'FN') AS fn, count(*) FILTER (error_class = 'TN') AS tn,
       (tp + tn) / n AS accuracy,
       coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
       coalesce(tn / nullif(tn + fp, 0), 0) AS specificity,
       coalesce(tp / nullif(tp + fp, 0), 0) AS ppv
FROM site_scores
GROUP BY model_name
