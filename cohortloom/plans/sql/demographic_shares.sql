-- uses: diabetes_cohort
SELECT attribute, code,
       if(attribute = 'race_cd', MAP {
           '01': 'American Indian or Alaska Native', '02': 'Asian', '03': 'Black or African American',
           '04': 'Native Hawaiian or Other Pacific Islander', '05': 'White', '06': 'Multiple race',
           '07': 'Refuse to answer', 'NI': 'No information', 'OT': 'Other', 'UN': 'Unknown/missing'
       }[code], NULL) AS label,
       count(*) AS n_patients,
       count(*) FILTER (outcome = 1) AS n_positive,
       100 * count(*) / (SELECT count(*) FROM diabetes_cohort) AS percentage
FROM (
    SELECT outcome, unnest(['gender_cd', 'race_cd']) AS attribute,
           unnest([coalesce(string_split(raw, ':')[-1], '(none)') FOR raw IN [gender_cd, race_cd]]) AS code
    FROM diabetes_cohort
    LEFT JOIN patient_dimension USING (patient_num)
)
GROUP BY attribute, code
