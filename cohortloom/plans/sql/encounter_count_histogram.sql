-- uses: outcome_free_followup
SELECT bin_width, low + (encounter_count - low) // bin_width * bin_width AS bin_start, count(*) AS n_patients
FROM (
    SELECT encounter_count, min(encounter_count) OVER () AS low, unnest([100, 4]) AS bin_width
    FROM outcome_free_followup
    WHERE encounter_count > 0
)
GROUP BY ALL
