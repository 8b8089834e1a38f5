SELECT model_name, person_id, outcome, probability, (probability > 0.5)::INT AS predicted,
       if(predicted = outcome, 'T', 'F') || if(predicted = 1, 'P', 'N') AS error_class
FROM risk_score
JOIN omop_person ON person_id = patient_id
WHERE outcome IS NOT NULL
