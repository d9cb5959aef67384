SELECT * FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, i.first_careunit, i.last_careunit, i.intime, i.outtime, i.los,
       a.admittime, a.dischtime, a.admission_type, a.discharge_location, a.hospital_expire_flag, a.race, a.insurance,
       p.gender, p.anchor_age,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death,
       CASE WHEN p.anchor_age < 40 THEN 'Under 40' WHEN p.anchor_age < 60 THEN '40-59' WHEN p.anchor_age < 80 THEN '60-79' WHEN p.anchor_age >= 80 THEN '80 and over' END AS age_band
FROM icustays i
LEFT JOIN admissions a ON i.subject_id = a.subject_id AND i.hadm_id = a.hadm_id
LEFT JOIN patients p ON i.subject_id = p.subject_id) c WHERE anchor_age >= 18 AND subject_id NOT IN (SELECT DISTINCT subject_id FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6 OR gap_hours_outtime < -6)
