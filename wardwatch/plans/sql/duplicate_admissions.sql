SELECT subject_id, hadm_id, 'rows per hadm_id outside 1 to 1' AS flag FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM admissions GROUP BY hadm_id HAVING count(*) > 1)
