SELECT subject_id, hadm_id, admittime, dischtime, deathtime, 'deathtime outside admittime to dischtime' AS flag FROM admissions WHERE deathtime IS NOT NULL AND (deathtime < admittime OR deathtime > dischtime)
