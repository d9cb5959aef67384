SELECT * FROM diagnoses WHERE (icd_version = 10 AND starts_with(icd_code, 'I46')) OR (icd_version = 9 AND starts_with(icd_code, '4275'))
