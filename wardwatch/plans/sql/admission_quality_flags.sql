WITH a AS (
  SELECT hadm_id, min(subject_id) AS subject_id, count(*) > 1 AS is_duplicate,
    coalesce(bool_or(coalesce(deathtime IS NOT NULL AND (deathtime < admittime OR deathtime > dischtime), false)), false) AS death_outside,
    coalesce(bool_or(coalesce((hospital_expire_flag = 1 AND deathtime IS NULL) OR (hospital_expire_flag = 0 AND deathtime IS NOT NULL), false)), false) AS death_flag_mismatch,
    coalesce(bool_or(discharge_location IS NULL), false) AS missing_discharge_location,
    coalesce(bool_or(coalesce(dischtime < admittime, false)), false) AS discharge_before_admission
  FROM admissions GROUP BY hadm_id),
s AS (SELECT hadm_id, count(DISTINCT stay_id) AS n FROM icustays WHERE hadm_id IS NOT NULL GROUP BY hadm_id),
o AS (SELECT DISTINCT hadm_id FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q)
SELECT a.hadm_id, a.subject_id, a.is_duplicate, a.death_outside, a.death_flag_mismatch, a.missing_discharge_location,
       a.discharge_before_admission, o.hadm_id IS NOT NULL AS stay_outside, coalesce(s.n, 0) AS n_icu_stays
FROM a LEFT JOIN s ON a.hadm_id = s.hadm_id LEFT JOIN o ON a.hadm_id = o.hadm_id
