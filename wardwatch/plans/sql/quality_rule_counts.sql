SELECT * FROM (
  SELECT 'implausible_age' AS rule, count(*) AS n_rows, count(DISTINCT subject_id) AS n_subjects FROM (SELECT subject_id, anchor_age, 'Age outside 18-120' AS flag FROM patients WHERE anchor_age < 18 OR anchor_age > 120) x
  UNION ALL SELECT 'negative_los', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, stay_id, los, 'los below 0' AS flag FROM icustays WHERE los < 0) x
  UNION ALL SELECT 'death_outside_admission', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, admittime, dischtime, deathtime, 'deathtime outside admittime to dischtime' AS flag FROM admissions WHERE deathtime IS NOT NULL AND (deathtime < admittime OR deathtime > dischtime)) x
  UNION ALL SELECT 'death_flag_mismatch', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, hospital_expire_flag, deathtime, (hospital_expire_flag = 1 AND deathtime IS NULL) AS flag_without_time, (hospital_expire_flag = 0 AND deathtime IS NOT NULL) AS time_without_flag FROM admissions WHERE (hospital_expire_flag = 1 AND deathtime IS NULL) OR (hospital_expire_flag = 0 AND deathtime IS NOT NULL)) x
  UNION ALL SELECT 'stay_outside_admission', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, stay_id, admittime, dischtime, intime, outtime, 'intime or outtime outside admittime to dischtime' AS flag FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q) x
  UNION ALL SELECT 'duplicate_admissions', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, 'rows per hadm_id outside 1 to 1' AS flag FROM admissions WHERE hadm_id IN (SELECT hadm_id FROM admissions GROUP BY hadm_id HAVING count(*) > 1)) x
  UNION ALL SELECT 'discrepancy_stay_start', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, stay_id, admittime, intime, gap_hours_intime, 'Consistency' AS check_type, 'intime vs admittime' AS variable, 'ICU stay began more than 6 hours after hospital admission and ended after discharge' AS flag, 'High' AS severity, 'Check the admission and ICU timestamps with the submitting unit; exclude the patient from the primary analysis' AS resolution FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6) x
  UNION ALL SELECT 'discrepancy_stay_end', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, stay_id, dischtime, outtime, gap_hours_outtime, 'Consistency' AS check_type, 'outtime vs dischtime' AS variable, 'ICU stay ended more than 6 hours before hospital discharge and began before admission' AS flag, 'High' AS severity, 'Check the admission and ICU timestamps with the submitting unit; exclude the patient from the primary analysis' AS resolution FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_outtime < -6) x
  UNION ALL SELECT 'discrepancy_missing_field', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, 'Completeness' AS check_type, 'discharge_location' AS variable, 'discharge_location is null' AS flag, 'Medium' AS severity, 'Query the missing value back to the submitting unit' AS resolution FROM admissions WHERE discharge_location IS NULL) x
  UNION ALL SELECT 'discharge_before_admission', count(*), count(DISTINCT subject_id) FROM (SELECT subject_id, hadm_id, admittime, dischtime, 'Discharge before admission' AS flag FROM admissions WHERE dischtime < admittime) x
) r
