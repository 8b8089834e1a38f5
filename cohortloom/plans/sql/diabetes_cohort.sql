-- uses: screened_by_load
SELECT * EXCLUDE (loads, broken_rule)
FROM screened_by_load
WHERE loads = 'all' AND broken_rule IS NULL
