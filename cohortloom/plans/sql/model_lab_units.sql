SELECT *
FROM (VALUES ('LOINC:2085-9', 'mg/dL'), ('LOINC:2345-7', 'mg/dL'), ('LOINC:74774-1', 'mg/dL'),
             ('LOINC:27353-2', 'mg/dL'), ('LOINC:9318-7', 'ug/mg{creat}'), ('LOINC:62238-1', 'mL/min/{1.73_m2}'),
             ('LOINC:4548-4', NULL), ('LOINC:17856-6', NULL)
) labs(lab_code, required_unit)
