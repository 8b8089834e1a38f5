SELECT DISTINCT patient_num, index_start_date, age_at_encounter_date
FROM index_visit
