SELECT subject_id, hadm_id, hospital_expire_flag, deathtime, (hospital_expire_flag = 1 AND deathtime IS NULL) AS flag_without_time, (hospital_expire_flag = 0 AND deathtime IS NOT NULL) AS time_without_flag FROM admissions WHERE (hospital_expire_flag = 1 AND deathtime IS NULL) OR (hospital_expire_flag = 0 AND deathtime IS NOT NULL)
