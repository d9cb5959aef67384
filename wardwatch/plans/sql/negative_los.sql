SELECT subject_id, hadm_id, stay_id, los, 'los below 0' AS flag FROM icustays WHERE los < 0
