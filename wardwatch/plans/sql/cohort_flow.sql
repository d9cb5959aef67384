SELECT * FROM (
  SELECT 1 AS step_no, 'all_patients' AS step, (SELECT count(*) FROM patients) AS n
  UNION ALL SELECT 2, 'code_identified', (SELECT count(*) FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) c)
  UNION ALL SELECT 3, 'excluded_under_18', (SELECT count(*) FROM (SELECT d.subject_id, d.hadm_id, d.icd_code, d.icd_version, p.gender, p.anchor_age,
       a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location,
       a.hospital_expire_flag, a.race, a.marital_status, a.insurance,
       i.stay_id, i.first_careunit, i.intime, i.outtime, i.los,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death
FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) d
LEFT JOIN patients p ON d.subject_id = p.subject_id
LEFT JOIN admissions a ON d.subject_id = a.subject_id AND d.hadm_id IS NOT DISTINCT FROM a.hadm_id
LEFT JOIN icustays i ON d.subject_id = i.subject_id AND d.hadm_id IS NOT DISTINCT FROM i.hadm_id) c WHERE anchor_age < 18)
  UNION ALL SELECT 4, 'excluded_high_severity', (SELECT count(*) FROM (SELECT d.subject_id, d.hadm_id, d.icd_code, d.icd_version, p.gender, p.anchor_age,
       a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location,
       a.hospital_expire_flag, a.race, a.marital_status, a.insurance,
       i.stay_id, i.first_careunit, i.intime, i.outtime, i.los,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death
FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) d
LEFT JOIN patients p ON d.subject_id = p.subject_id
LEFT JOIN admissions a ON d.subject_id = a.subject_id AND d.hadm_id IS NOT DISTINCT FROM a.hadm_id
LEFT JOIN icustays i ON d.subject_id = i.subject_id AND d.hadm_id IS NOT DISTINCT FROM i.hadm_id) c WHERE subject_id IN (SELECT DISTINCT subject_id FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6 OR gap_hours_outtime < -6))
  UNION ALL SELECT 5, 'final_cohort', (SELECT count(*) FROM (SELECT d.subject_id, d.hadm_id, d.icd_code, d.icd_version, p.gender, p.anchor_age,
       a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admission_location, a.discharge_location,
       a.hospital_expire_flag, a.race, a.marital_status, a.insurance,
       i.stay_id, i.first_careunit, i.intime, i.outtime, i.los,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death
FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) d
LEFT JOIN patients p ON d.subject_id = p.subject_id
LEFT JOIN admissions a ON d.subject_id = a.subject_id AND d.hadm_id IS NOT DISTINCT FROM a.hadm_id
LEFT JOIN icustays i ON d.subject_id = i.subject_id AND d.hadm_id IS NOT DISTINCT FROM i.hadm_id) c WHERE anchor_age >= 18 AND subject_id NOT IN (SELECT DISTINCT subject_id FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6 OR gap_hours_outtime < -6))
) f ORDER BY step_no
