SELECT count(*) AS n_rows, count(DISTINCT subject_id) AS n_patients FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) c
