-- uses: site_scores
WITH members AS (
    SELECT outcome, a.probability AS pa, b.probability AS pb, f.probability AS pf
    FROM (FROM site_scores WHERE model_name = 'boosted_a') a
    JOIN (FROM site_scores WHERE model_name = 'boosted_b') b USING (person_id, outcome)
    JOIN (FROM site_scores WHERE model_name = 'forest') f USING (person_id, outcome)
), verdicts AS (
    SELECT 'mean' AS method, outcome, (pa + pb + pf) / 3 >= 0.5 AS flagged FROM members
    UNION ALL
    SELECT 'vote', outcome, (pa > 0.5)::INT + (pb > 0.5)::INT + (pf > 0.5)::INT >= 2 FROM members
)
SELECT method,
       count(*) FILTER (flagged AND outcome = 1) AS tp, count(*) FILTER (flagged AND outcome = 0) AS fp,
       count(*) FILTER (NOT flagged AND outcome = 1) AS fn, count(*) FILTER (NOT flagged AND outcome = 0) AS tn,
       coalesce((tp + tn) / nullif(count(outcome), 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fn, 0), 0) AS sensitivity,
       coalesce(tn / nullif(tn + fp, 0), 0) AS specificity
FROM (SELECT unnest(['mean', 'vote']) AS method)
LEFT JOIN verdicts USING (method)
GROUP BY method
