WITH trimmed AS (
    SELECT file_name, line_no, trim(line_text, ' ' || chr(9) || chr(10) || chr(13)) AS line FROM code_file_line
), entries AS (
    SELECT file_name, line_no, line AS source_code, NULL AS target_code
    FROM trimmed
    WHERE file_name IN ('expert_labs', 'diabetes_drugs')
    UNION ALL
    SELECT file_name, line_no, split_part(line, '|', 1), split_part(line, '|', 2)
    FROM trimmed
    WHERE file_name = 'icd9_to_icd10' AND split_part(line, '|', 2) <> ''
    UNION ALL
    SELECT file_name, line_no, split_part(line, ',', 1),
           coalesce(nullif(ltrim(split_part(split_part(line, ',', 2), '.', 1), '0'), ''), '0') || '.'
           || coalesce(nullif(rtrim(split_part(split_part(line, ',', 2), '.', 2), '0'), ''), '0')
    FROM trimmed
    WHERE file_name IN ('icd10_phecode', 'icd9_phecode_v1', 'icd9_phecode_v2')
      AND regexp_full_match(split_part(line, ',', 2), '[0-9]+(\.[0-9]+)?')
)
SELECT file_name, source_code, target_code
FROM entries
WHERE source_code <> ''
QUALIFY line_no = if(file_name = 'icd9_phecode_v2', min(line_no) OVER (PARTITION BY file_name, source_code),
                     max(line_no) OVER (PARTITION BY file_name, source_code))
