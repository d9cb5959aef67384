SELECT subject_id, hadm_id, 'Completeness' AS check_type, 'discharge_location' AS variable, 'discharge_location is null' AS flag, 'Medium' AS severity, 'Query the missing value back to the submitting unit' AS resolution FROM admissions WHERE discharge_location IS NULL
