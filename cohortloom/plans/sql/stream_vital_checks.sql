SELECT vital, strftime(start_date, '%Y-%m') AS year_month,
       count(*) FILTER (nval_num > low AND nval_num < high) AS n_accepted,
       count(*) FILTER (nval_num <= low OR nval_num >= high) AS n_out_of_range,
       count(*) FILTER (nval_num IS NULL) AS n_missing,
       avg(nval_num) FILTER (nval_num > low AND nval_num < high) AS mean_value
FROM observation_fact
JOIN (VALUES ('weight', 'VIT|WT', 65, 600), ('height', 'VIT|HT', 36, 96),
             ('diastolic', 'VIT|DIASTOLIC', 40, 160), ('systolic', 'VIT|SYSTOLIC', 60, 190)
) ranges(vital, prefix, low, high) ON starts_with(concept_cd, prefix)
GROUP BY ALL
