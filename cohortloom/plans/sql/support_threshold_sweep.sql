-- uses: candidate_cells
WITH thresholds AS (
    SELECT 'med' AS block, unnest([10, 20, 40, 50, 60, 80, 200]) AS threshold
    UNION ALL SELECT 'dx', unnest([10, 20, 40, 50, 60, 80, 200])
    UNION ALL SELECT 'lab', unnest([20, 40, 50, 60, 80, 100, 120, 140])
), cells AS (
    SELECT *, count(*) OVER (PARTITION BY block, feature) AS support FROM candidate_cells WHERE kind <> 'other_lab'
)
SELECT block, threshold,
       count(DISTINCT feature) FILTER (support > threshold) AS n_features,
       count(DISTINCT patient_num) FILTER (support > threshold) AS n_patients_kept,
       count(DISTINCT patient_num) - n_patients_kept AS n_patients_lost
FROM thresholds
LEFT JOIN cells USING (block)
GROUP BY block, threshold
