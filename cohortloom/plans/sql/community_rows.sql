-- uses: diabetes_cohort
SELECT patient_num, indicator, fact
FROM diabetes_cohort
JOIN zcta_cvs ON zcta = zip_cd
WHERE period = '2016-2020'
  AND indicator IN ('ACS_GINI', 'ACS_MedHHIncome', 'ACS_pctCollGrad', 'ACS_pctPoverty100', 'ACS_Unemployment')
