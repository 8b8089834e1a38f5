-- uses: feature_completeness
SELECT sex_missing, column_name, count(value) AS n_values, count(*) - count(value) AS n_null,
       avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (SELECT *, sex_cd IS NULL AS sex_missing FROM feature_completeness WHERE bmi IS NULL AND total_feature_count <= 5)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    lab_feature_count, med_feature_count, dx_feature_count, total_feature_count, outcome, age_at_encounter_date,
    median_diastolic_value, median_systolic_value
))
GROUP BY sex_missing, column_name
