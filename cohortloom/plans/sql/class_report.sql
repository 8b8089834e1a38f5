-- uses: site_scores
WITH scoped AS (
    SELECT *, 'all' AS scope FROM site_scores
    UNION ALL
    SELECT *, 'confident' FROM site_scores WHERE probability > 0.97
), classes AS (
    SELECT model_name, scope, class::VARCHAR AS label,
           coalesce(avg((outcome = class)::INT) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (outcome = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           count(*) FILTER (outcome = class) AS n,
           avg((predicted = outcome)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM scoped)
    GROUP BY model_name, scope, class
)
SELECT model_name, scope, label, p AS "precision", r AS recall, f AS f1, n AS support, accuracy FROM classes
UNION ALL
SELECT model_name, scope, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy) FROM classes GROUP BY 1, 2
UNION ALL
SELECT model_name, scope, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT,
       max(accuracy)
FROM classes GROUP BY 1, 2
