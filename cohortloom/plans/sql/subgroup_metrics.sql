-- uses: metrics_by_group
SELECT * FROM metrics_by_group WHERE attribute IN ('race_cd', 'gender_cd', 'age_group')
