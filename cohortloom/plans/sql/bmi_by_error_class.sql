-- uses: error_classes, body_mass_index
SELECT model_name, error_class, (low + floor((bmi - low) / 3) * 3)::INT AS bin_start, count(*) AS n_patients
FROM (
    SELECT *, floor(min(bmi) OVER (PARTITION BY model_name)) AS low
    FROM error_classes
    JOIN body_mass_index USING (patient_num)
    WHERE bmi IS NOT NULL
)
GROUP BY ALL
