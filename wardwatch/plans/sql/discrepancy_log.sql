SELECT row_number() OVER (ORDER BY rule_pos, hadm_id, stay_id, subject_id) AS record_id,
       subject_id, hadm_id, check_type, variable, flag, severity, resolution
FROM (
  SELECT 0 AS rule_pos, subject_id, hadm_id, stay_id, 'Consistency' AS check_type, 'intime vs admittime' AS variable,
         'ICU stay began more than 6 hours after hospital admission and ended after discharge' AS flag, 'High' AS severity, 'Check the admission and ICU timestamps with the submitting unit; exclude the patient from the primary analysis' AS resolution
  FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_intime < -6
  UNION ALL
  SELECT 1, subject_id, hadm_id, stay_id, 'Consistency', 'outtime vs dischtime', 'ICU stay ended more than 6 hours before hospital discharge and began before admission', 'High', 'Check the admission and ICU timestamps with the submitting unit; exclude the patient from the primary analysis'
  FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime) q WHERE gap_hours_outtime < -6
  UNION ALL
  SELECT 2, subject_id, hadm_id, NULL, 'Completeness', 'discharge_location', 'discharge_location is null', 'Medium', 'Query the missing value back to the submitting unit'
  FROM admissions WHERE discharge_location IS NULL
) l
