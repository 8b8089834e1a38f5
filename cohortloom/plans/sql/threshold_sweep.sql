-- uses: site_scores
SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM (
    SELECT model_name, threshold_pct, count(*) FILTER (flagged) AS n_flagged,
           avg((flagged = (outcome = 1))::INT) AS accuracy,
           coalesce(avg(outcome) FILTER (flagged), 0) AS "precision",
           coalesce(avg(flagged::INT) FILTER (outcome = 1), 0) AS recall
    FROM (
        SELECT *, probability >= threshold_pct / 100 AS flagged
        FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM site_scores)
    )
    GROUP BY model_name, threshold_pct
)
