-- uses: candidate_cells, context_cells
WITH kept AS (
    SELECT * EXCLUDE kind FROM candidate_cells WHERE kind = 'usual'
    QUALIFY count(*) OVER (PARTITION BY block, feature) > 50
)
SELECT * FROM kept
UNION ALL
SELECT * FROM context_cells SEMI JOIN kept USING (patient_num)
