SELECT DISTINCT subject_id FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6 OR gap_hours_outtime < -6
