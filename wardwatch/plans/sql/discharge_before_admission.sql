SELECT subject_id, hadm_id, admittime, dischtime, 'Discharge before admission' AS flag FROM admissions WHERE dischtime < admittime
