SELECT DISTINCT * FROM admissions
