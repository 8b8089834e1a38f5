-- uses: diabetes_cohort
SELECT model_name, patient_num, outcome, probability, (probability > 0.5)::INT AS predicted,
       if(predicted = outcome, 'T', 'F') || if(predicted = 1, 'P', 'N') AS error_class
FROM risk_score
JOIN diabetes_cohort ON patient_num = patient_id
