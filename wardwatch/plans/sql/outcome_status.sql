SELECT subject_id, hadm_id,
  CASE WHEN hospital_expire_flag = 1 THEN 'died in hospital' WHEN hospital_expire_flag IS NOT NULL THEN 'survived to hospital discharge' END AS status,
  'Patient ' || subject_id::VARCHAR || ' ' || CASE WHEN hospital_expire_flag = 1 THEN 'died in hospital' WHEN hospital_expire_flag IS NOT NULL THEN 'survived to hospital discharge' END AS message
FROM admissions
