SELECT 'patients' AS table_name, count(*) AS n_rows, 5 AS n_cols FROM patients UNION ALL SELECT 'admissions', count(*), 16 FROM admissions UNION ALL SELECT 'icustays', count(*), 8 FROM icustays UNION ALL SELECT 'diagnoses', count(*), 5 FROM diagnoses
