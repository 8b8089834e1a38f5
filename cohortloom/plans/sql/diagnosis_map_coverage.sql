-- uses: extract_diagnoses, diagnosis_code_features
SELECT split_part(concept_cd, ':', 1) AS vocabulary,
       count(*) AS n_rows,
       count(*) FILTER (mapped) AS n_mapped_rows,
       count(DISTINCT concept_cd) AS n_codes,
       count(DISTINCT concept_cd) FILTER (NOT mapped) AS n_unmapped_codes,
       count(DISTINCT feature) FILTER (mapped) AS n_phecodes,
       count(DISTINCT feature) FILTER (NOT mapped) AS n_fallback_features
FROM extract_diagnoses
JOIN (SELECT *, starts_with(feature, 'phe_') AS mapped FROM diagnosis_code_features) USING (concept_cd)
GROUP BY ALL
