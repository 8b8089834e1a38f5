-- uses: outcome_free_followup
SELECT last_year, low + (age - low) // 4 * 4 AS bin_start, count(*) AS n_patients,
       count(*) FILTER (age > 50) AS n_over_50
FROM (
    SELECT *, min(age) OVER (PARTITION BY last_year) AS low
    FROM outcome_free_followup
    WHERE last_year IN (1, 2) AND age IS NOT NULL
)
GROUP BY ALL
