SELECT d.subject_id, d.hadm_id, d.icd_code, d.icd_version, p.gender, p.anchor_age,
       a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location,
       a.hospital_expire_flag, a.race, a.marital_status, a.insurance,
       i.stay_id, i.first_careunit, i.intime, i.outtime, i.los,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death
FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) d
LEFT JOIN patients p ON d.subject_id = p.subject_id
LEFT JOIN admissions a ON d.subject_id = a.subject_id AND d.hadm_id IS NOT DISTINCT FROM a.hadm_id
LEFT JOIN icustays i ON d.subject_id = i.subject_id AND d.hadm_id IS NOT DISTINCT FROM i.hadm_id
