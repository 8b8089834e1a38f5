-- uses: site_scores
SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr,
       tp / (tp + fp) AS "precision"
FROM (
    SELECT DISTINCT model_name, probability AS threshold,
           (sum(outcome) OVER from_top)::BIGINT AS tp, (sum(1 - outcome) OVER from_top)::BIGINT AS fp,
           sum(outcome) OVER whole AS positives, sum(1 - outcome) OVER whole AS negatives
    FROM site_scores
    WINDOW whole AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY probability DESC)
)
