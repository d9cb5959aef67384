WITH repaired AS (SELECT *, translate(icd_code, 'abcdefghijklmnopqrstuvwxyz .' || chr(9) || chr(10) || chr(13),
                                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS repaired_code,
                         coalesce((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469'))
                                  OR (icd_version = 9 AND icd_code = '4275'), false) AS exact FROM diagnoses)
SELECT subject_id, hadm_id, seq_num, icd_code, icd_version, repaired_code, icd_code <> repaired_code AS misspelt,
       icd_version IS DISTINCT FROM CASE WHEN repaired_code = '4275' THEN 9 ELSE 10 END AS wrong_version,
       subject_id NOT IN (SELECT subject_id FROM repaired WHERE exact) AS missed_patient
FROM repaired WHERE NOT exact AND repaired_code IN ('I46', 'I460', 'I461', 'I462', 'I469', '4275')
