WITH variables AS (
    PIVOT (SELECT zcta AS zip5, indicator, fact FROM zcta_cvs WHERE period = '2013-2017')
    ON indicator IN ('B01003_001E', 'B15003_022E', 'B15003_023E', 'B15003_024E', 'B15003_025E', 'B19013_001E',
                     'B19083_001E', 'B23025_001E', 'B23025_005E', 'C17002_002E', 'C17002_003E')
    USING avg(fact)
), persons AS (
    SELECT person_id, if(regexp_full_match(area, '[0-9]{4,5}'), lpad(area, 5, '0'), NULL) AS zip5
    FROM (SELECT person_id, split_part(zipcode, '-', 1) AS area FROM omop_person)
)
SELECT person_id, zip5, B19083_001E AS acs_gini, B19013_001E AS acs_medhhincome,
       round_even((B15003_022E + B15003_023E + B15003_024E + B15003_025E) * 10000 / nullif(B01003_001E, 0), 0) / 100
           AS acs_pctcollgrad,
       round_even((C17002_002E + C17002_003E) * 10000 / nullif(B01003_001E, 0), 0) / 100 AS acs_pctpoverty100,
       round_even(B23025_005E * 10000 / nullif(B23025_001E, 0), 0) / 100 AS acs_unemployment
FROM persons
LEFT JOIN variables USING (zip5)
