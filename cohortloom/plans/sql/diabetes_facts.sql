SELECT patient_num, start_date, import_date,
       CASE
           WHEN starts_with(concept_cd, 'ICD10CM:E11')
             OR regexp_full_match(concept_cd, 'ICD9CM:250\.[0-9][02]')
             OR (concept_cd IN ('LOINC:4548-4', 'LOINC:4549-2', 'LOINC:17856-6')
                 AND nval_num >= 6.5 AND nval_num < 20 AND units_cd <> 'mg/dL'
                 AND (units_cd <> 'mL/min' OR concept_cd = 'LOINC:17856-6')) THEN 'onset'
           WHEN regexp_matches(concept_cd, '^(ICD10CM:E(08|09|13)|ICD9CM:249)') THEN 'other'
           WHEN regexp_full_match(concept_cd, 'ICD9CM:250\.[0-9][13]')
             OR regexp_matches(concept_cd, '^(ICD10CM:(E10|O24\.0)|ICD9CM:648\.[08])') THEN 'type1'
       END AS kind
FROM observation_fact
WHERE kind IS NOT NULL
