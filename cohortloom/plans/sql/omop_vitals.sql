-- uses: omop_coded_measurements
WITH readings AS (
    SELECT person_id, vital, if(unit = 'kg', value * 2.20462, value) AS x FROM omop_coded_measurements WHERE allowed
), heights AS (
    SELECT person_id, x AS mode_height
    FROM readings
    WHERE vital = 'height' AND x > 36 AND x < 96
    GROUP BY person_id, x
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, x) = 1
), body AS (
    SELECT person_id, mode_height, median(x) AS median_weight, median(x) / (mode_height * mode_height) * 703 AS bmi
    FROM readings
    JOIN heights USING (person_id)
    WHERE vital = 'weight' AND x > 65 AND x < 600
    GROUP BY person_id, mode_height
    HAVING bmi > 15 AND bmi < 60
), pressures AS (
    SELECT person_id,
           avg(x) FILTER (vital = 'diastolic' AND x > 40 AND x < 160) AS median_diastolic_value,
           avg(x) FILTER (vital = 'systolic' AND x > 60 AND x < 190) AS median_systolic_value
    FROM readings
    GROUP BY person_id
)
SELECT *
FROM body
FULL JOIN pressures USING (person_id)
WHERE coalesce(bmi, median_diastolic_value, median_systolic_value) IS NOT NULL
