-- uses: cohort_facts
SELECT patient_num, concept_cd, max(quantity_num) AS answer
FROM cohort_facts
WHERE is_screening
GROUP BY ALL
HAVING answer <> 9
