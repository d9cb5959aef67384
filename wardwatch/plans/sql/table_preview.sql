SELECT * FROM admissions ORDER BY hadm_id ASC NULLS LAST, admittime ASC NULLS LAST, dischtime ASC NULLS LAST LIMIT 6
