-- uses: completeness_with_error_class
SELECT attribute, group_value, max_features, count(*) FILTER (total <= max_features) AS n_patients, count(*) AS n_group
FROM (
    SELECT *, unnest([1, 2, 3, 4, 5]) AS max_features
    FROM (
        SELECT total_feature_count AS total, unnest(['outcome', 'gender_cd', 'error_class']) AS attribute,
               unnest([outcome::VARCHAR, coalesce(gender_cd, 'UNK'), error_class]) AS group_value
        FROM completeness_with_error_class
    )
)
WHERE group_value IS NOT NULL
GROUP BY attribute, group_value, max_features
