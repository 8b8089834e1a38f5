-- uses: diagnosis_code_features
SELECT concept_cd, feature, count(*) AS n_facts
FROM observation_fact
JOIN diagnosis_code_features USING (concept_cd)
WHERE concept_cd LIKE 'ICD%'
GROUP BY ALL
