SELECT subject_id, hadm_id, admittime, dischtime, deathtime, deathtime < admittime AS death_before_admission, deathtime > dischtime AS death_after_discharge FROM admissions WHERE deathtime IS NOT NULL AND (deathtime < admittime OR deathtime > dischtime)
