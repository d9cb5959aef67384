WITH followed AS (SELECT *, lag(d) OVER (PARTITION BY hadm_id ORDER BY delivery_seq) AS before FROM admission_deliveries d),
compared AS (
    SELECT * EXCLUDE (before), before IS NULL AS is_first, concat_ws(',',
           CASE WHEN subject_id IS DISTINCT FROM before.subject_id THEN 'subject_id' END,
           CASE WHEN hadm_id IS DISTINCT FROM before.hadm_id THEN 'hadm_id' END,
           CASE WHEN admittime IS DISTINCT FROM before.admittime THEN 'admittime' END,
           CASE WHEN dischtime IS DISTINCT FROM before.dischtime THEN 'dischtime' END,
           CASE WHEN deathtime IS DISTINCT FROM before.deathtime THEN 'deathtime' END,
           CASE WHEN admission_type IS DISTINCT FROM before.admission_type THEN 'admission_type' END,
           CASE WHEN admit_provider_id IS DISTINCT FROM before.admit_provider_id THEN 'admit_provider_id' END,
           CASE WHEN admission_location IS DISTINCT FROM before.admission_location THEN 'admission_location' END,
           CASE WHEN discharge_location IS DISTINCT FROM before.discharge_location THEN 'discharge_location' END,
           CASE WHEN insurance IS DISTINCT FROM before.insurance THEN 'insurance' END,
           CASE WHEN language IS DISTINCT FROM before.language THEN 'language' END,
           CASE WHEN marital_status IS DISTINCT FROM before.marital_status THEN 'marital_status' END,
           CASE WHEN race IS DISTINCT FROM before.race THEN 'race' END,
           CASE WHEN edregtime IS DISTINCT FROM before.edregtime THEN 'edregtime' END,
           CASE WHEN edouttime IS DISTINCT FROM before.edouttime THEN 'edouttime' END,
           CASE WHEN hospital_expire_flag IS DISTINCT FROM before.hospital_expire_flag THEN 'hospital_expire_flag' END) AS changed
    FROM followed),
versions AS (SELECT * FROM compared WHERE is_first OR changed != '')
SELECT row_number() OVER record AS version_no, delivery_seq AS valid_from_seq, lead(delivery_seq) OVER record AS valid_to_seq,
       CASE WHEN NOT is_first THEN changed END AS changed_columns,
           subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admit_provider_id,
           admission_location, discharge_location, insurance, language, marital_status, race, edregtime,
           edouttime, hospital_expire_flag
FROM versions WINDOW record AS (PARTITION BY hadm_id ORDER BY delivery_seq)
