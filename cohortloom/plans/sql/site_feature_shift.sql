-- uses: selected_features, omop_connector
WITH both_sides AS (
    SELECT 'study' AS side, * EXCLUDE (patient_num, outcome, phe_649_1) FROM selected_features
    UNION ALL BY NAME
    SELECT 'site' AS side, * EXCLUDE (person_id, outcome, mode_height, loinc_4548_4, loinc_17856_6) FROM omop_connector
), described AS (
    SELECT side, feature, count(value) AS n_values, count(*) - count(value) AS n_null,
           1 - count(value) / count(*) AS null_share, avg(value) AS mean,
           if(count(value) > 1 AND min(value) = max(value), 0, stddev_samp(value)) AS std
    FROM both_sides UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE side)))
    GROUP BY side, feature
)
SELECT feature,
       study.n_values AS study_n_values, study.n_null AS study_n_null, study.null_share AS study_null_share,
       study.mean AS study_mean, study.std AS study_std,
       site.n_values AS site_n_values, site.n_null AS site_n_null, site.null_share AS site_null_share,
       site.mean AS site_mean, site.std AS site_std,
       (site.mean - study.mean) / nullif(sqrt((study.std ** 2 + site.std ** 2) / 2), 0) AS standardised_difference
FROM (FROM described WHERE side = 'study') AS study
JOIN (FROM described WHERE side = 'site') AS site USING (feature)
