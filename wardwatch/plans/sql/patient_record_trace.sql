WITH traced AS (SELECT DISTINCT subject_id FROM (SELECT subject_id, hadm_id, icd_code, icd_version FROM diagnoses WHERE ((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (icd_version = 9 AND icd_code = '4275'))) c)
SELECT e.subject_id, e.event, e.hadm_id, e.stay_id, e.start_time, e.end_time, p.gender, p.anchor_age FROM (
  SELECT subject_id, 'admission' AS event, hadm_id, NULL::BIGINT AS stay_id, admittime AS start_time, dischtime AS end_time FROM admissions WHERE subject_id IN (SELECT subject_id FROM traced)
  UNION ALL
  SELECT subject_id, 'icu_stay', hadm_id, stay_id, intime, outtime FROM icustays WHERE subject_id IN (SELECT subject_id FROM traced)
) e LEFT JOIN patients p ON e.subject_id = p.subject_id
