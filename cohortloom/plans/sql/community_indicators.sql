-- uses: community_rows
SELECT patient_num,
       coalesce(avg(fact) FILTER (indicator = 'ACS_GINI'), -100) AS acs_gini,
       coalesce(avg(fact) FILTER (indicator = 'ACS_MedHHIncome'), -100) AS acs_medhhincome,
       coalesce(avg(fact) FILTER (indicator = 'ACS_pctCollGrad'), -100) AS acs_pctcollgrad,
       coalesce(avg(fact) FILTER (indicator = 'ACS_pctPoverty100'), -100) AS acs_pctpoverty100,
       coalesce(avg(fact) FILTER (indicator = 'ACS_Unemployment'), -100) AS acs_unemployment
FROM community_rows
GROUP BY patient_num
