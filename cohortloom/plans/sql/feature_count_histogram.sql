-- uses: completeness_with_error_class
SELECT population, low + (total - low) // 3 * 3 AS bin_start, count(*) AS n_patients
FROM (
    SELECT *, min(total) OVER (PARTITION BY population) AS low
    FROM (
        SELECT total_feature_count AS total, unnest(['all', 'outcome_' || outcome, error_class]) AS population
        FROM completeness_with_error_class
    )
    WHERE population NOT IN ('TP', 'TN')
)
GROUP BY ALL
