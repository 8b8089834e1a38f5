-- uses: candidate_cells
SELECT block, feature, count(*) AS n_patients, count(*) > 50 AS kept,
       row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, feature)::INT AS support_rank
FROM candidate_cells
GROUP BY block, feature
