-- uses: omop_demographics, omop_vitals, omop_census_by_zip
SELECT *
FROM (SELECT person_id, outcome FROM omop_person)
JOIN omop_demographics USING (person_id)
JOIN omop_census_by_zip USING (person_id)
LEFT JOIN omop_vitals USING (person_id)
WHERE person_id IN (
    SELECT person_id FROM omop_drug
    UNION SELECT person_id FROM omop_condition
    UNION SELECT person_id FROM omop_measurement
)
