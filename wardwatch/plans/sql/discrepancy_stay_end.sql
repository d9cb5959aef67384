SELECT subject_id, hadm_id, stay_id, dischtime, outtime, gap_hours_outtime, 'Consistency' AS check_type, 'outtime vs dischtime' AS variable, 'ICU stay ended more than 6 hours before hospital discharge and began before admission' AS flag, 'High' AS severity, 'Check the admission and ICU timestamps with the submitting unit; exclude the patient from the primary analysis' AS resolution FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_outtime < -6
