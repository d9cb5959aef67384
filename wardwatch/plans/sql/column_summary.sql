SELECT 'patients' AS table_name, 'subject_id' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE "subject_id" IS NULL) AS n_missing, min("subject_id"::DOUBLE) AS min_value, quantile_cont("subject_id"::DOUBLE, 0.25) AS q1, quantile_cont("subject_id"::DOUBLE, 0.5) AS median, avg("subject_id"::DOUBLE) AS mean, quantile_cont("subject_id"::DOUBLE, 0.75) AS q3, max("subject_id"::DOUBLE) AS max_value FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "gender" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM patients
UNION ALL
SELECT 'patients', 'anchor_age', 'numeric', count(*) FILTER (WHERE "anchor_age" IS NULL), min("anchor_age"::DOUBLE), quantile_cont("anchor_age"::DOUBLE, 0.25), quantile_cont("anchor_age"::DOUBLE, 0.5), avg("anchor_age"::DOUBLE), quantile_cont("anchor_age"::DOUBLE, 0.75), max("anchor_age"::DOUBLE) FROM patients
UNION ALL
SELECT 'patients', 'anchor_year', 'numeric', count(*) FILTER (WHERE "anchor_year" IS NULL), min("anchor_year"::DOUBLE), quantile_cont("anchor_year"::DOUBLE, 0.25), quantile_cont("anchor_year"::DOUBLE, 0.5), avg("anchor_year"::DOUBLE), quantile_cont("anchor_year"::DOUBLE, 0.75), max("anchor_year"::DOUBLE) FROM patients
UNION ALL
SELECT 'patients', 'dod', 'time', count(*) FILTER (WHERE "dod" IS NULL), min(("dod" - DATE '1970-01-01')::DOUBLE), quantile_cont(("dod" - DATE '1970-01-01')::DOUBLE, 0.25), quantile_cont(("dod" - DATE '1970-01-01')::DOUBLE, 0.5), avg(("dod" - DATE '1970-01-01')::DOUBLE), quantile_cont(("dod" - DATE '1970-01-01')::DOUBLE, 0.75), max(("dod" - DATE '1970-01-01')::DOUBLE) FROM patients
UNION ALL
SELECT 'admissions', 'subject_id', 'numeric', count(*) FILTER (WHERE "subject_id" IS NULL), min("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.25), quantile_cont("subject_id"::DOUBLE, 0.5), avg("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.75), max("subject_id"::DOUBLE) FROM admissions
UNION ALL
SELECT 'admissions', 'hadm_id', 'numeric', count(*) FILTER (WHERE "hadm_id" IS NULL), min("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.25), quantile_cont("hadm_id"::DOUBLE, 0.5), avg("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.75), max("hadm_id"::DOUBLE) FROM admissions
UNION ALL
SELECT 'admissions', 'admittime', 'time', count(*) FILTER (WHERE "admittime" IS NULL), min((epoch_us("admittime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("admittime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("admittime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("admittime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("admittime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("admittime")::DOUBLE / 1000000.0)) FROM admissions
UNION ALL
SELECT 'admissions', 'dischtime', 'time', count(*) FILTER (WHERE "dischtime" IS NULL), min((epoch_us("dischtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("dischtime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("dischtime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("dischtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("dischtime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("dischtime")::DOUBLE / 1000000.0)) FROM admissions
UNION ALL
SELECT 'admissions', 'deathtime', 'time', count(*) FILTER (WHERE "deathtime" IS NULL), min((epoch_us("deathtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("deathtime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("deathtime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("deathtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("deathtime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("deathtime")::DOUBLE / 1000000.0)) FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_type' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "admission_type" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admit_provider_id' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "admit_provider_id" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_location' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "admission_location" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'discharge_location' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "discharge_location" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'insurance' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "insurance" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'language' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "language" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'marital_status' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "marital_status" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'race' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "race" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM admissions
UNION ALL
SELECT 'admissions', 'edregtime', 'time', count(*) FILTER (WHERE "edregtime" IS NULL), min((epoch_us("edregtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("edregtime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("edregtime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("edregtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("edregtime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("edregtime")::DOUBLE / 1000000.0)) FROM admissions
UNION ALL
SELECT 'admissions', 'edouttime', 'time', count(*) FILTER (WHERE "edouttime" IS NULL), min((epoch_us("edouttime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("edouttime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("edouttime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("edouttime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("edouttime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("edouttime")::DOUBLE / 1000000.0)) FROM admissions
UNION ALL
SELECT 'admissions', 'hospital_expire_flag', 'numeric', count(*) FILTER (WHERE "hospital_expire_flag" IS NULL), min("hospital_expire_flag"::DOUBLE), quantile_cont("hospital_expire_flag"::DOUBLE, 0.25), quantile_cont("hospital_expire_flag"::DOUBLE, 0.5), avg("hospital_expire_flag"::DOUBLE), quantile_cont("hospital_expire_flag"::DOUBLE, 0.75), max("hospital_expire_flag"::DOUBLE) FROM admissions
UNION ALL
SELECT 'icustays', 'subject_id', 'numeric', count(*) FILTER (WHERE "subject_id" IS NULL), min("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.25), quantile_cont("subject_id"::DOUBLE, 0.5), avg("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.75), max("subject_id"::DOUBLE) FROM icustays
UNION ALL
SELECT 'icustays', 'hadm_id', 'numeric', count(*) FILTER (WHERE "hadm_id" IS NULL), min("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.25), quantile_cont("hadm_id"::DOUBLE, 0.5), avg("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.75), max("hadm_id"::DOUBLE) FROM icustays
UNION ALL
SELECT 'icustays', 'stay_id', 'numeric', count(*) FILTER (WHERE "stay_id" IS NULL), min("stay_id"::DOUBLE), quantile_cont("stay_id"::DOUBLE, 0.25), quantile_cont("stay_id"::DOUBLE, 0.5), avg("stay_id"::DOUBLE), quantile_cont("stay_id"::DOUBLE, 0.75), max("stay_id"::DOUBLE) FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'first_careunit' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "first_careunit" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM icustays
UNION ALL
SELECT 'icustays' AS table_name, 'last_careunit' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "last_careunit" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM icustays
UNION ALL
SELECT 'icustays', 'intime', 'time', count(*) FILTER (WHERE "intime" IS NULL), min((epoch_us("intime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("intime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("intime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("intime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("intime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("intime")::DOUBLE / 1000000.0)) FROM icustays
UNION ALL
SELECT 'icustays', 'outtime', 'time', count(*) FILTER (WHERE "outtime" IS NULL), min((epoch_us("outtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("outtime")::DOUBLE / 1000000.0), 0.25), quantile_cont((epoch_us("outtime")::DOUBLE / 1000000.0), 0.5), avg((epoch_us("outtime")::DOUBLE / 1000000.0)), quantile_cont((epoch_us("outtime")::DOUBLE / 1000000.0), 0.75), max((epoch_us("outtime")::DOUBLE / 1000000.0)) FROM icustays
UNION ALL
SELECT 'icustays', 'los', 'numeric', count(*) FILTER (WHERE "los" IS NULL), min("los"::DOUBLE), quantile_cont("los"::DOUBLE, 0.25), quantile_cont("los"::DOUBLE, 0.5), avg("los"::DOUBLE), quantile_cont("los"::DOUBLE, 0.75), max("los"::DOUBLE) FROM icustays
UNION ALL
SELECT 'diagnoses', 'subject_id', 'numeric', count(*) FILTER (WHERE "subject_id" IS NULL), min("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.25), quantile_cont("subject_id"::DOUBLE, 0.5), avg("subject_id"::DOUBLE), quantile_cont("subject_id"::DOUBLE, 0.75), max("subject_id"::DOUBLE) FROM diagnoses
UNION ALL
SELECT 'diagnoses', 'hadm_id', 'numeric', count(*) FILTER (WHERE "hadm_id" IS NULL), min("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.25), quantile_cont("hadm_id"::DOUBLE, 0.5), avg("hadm_id"::DOUBLE), quantile_cont("hadm_id"::DOUBLE, 0.75), max("hadm_id"::DOUBLE) FROM diagnoses
UNION ALL
SELECT 'diagnoses', 'seq_num', 'numeric', count(*) FILTER (WHERE "seq_num" IS NULL), min("seq_num"::DOUBLE), quantile_cont("seq_num"::DOUBLE, 0.25), quantile_cont("seq_num"::DOUBLE, 0.5), avg("seq_num"::DOUBLE), quantile_cont("seq_num"::DOUBLE, 0.75), max("seq_num"::DOUBLE) FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'icd_code' AS column_name, 'text' AS kind, count(*) FILTER (WHERE "icd_code" IS NULL) AS n_missing, NULL::DOUBLE AS min_value, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS mean, NULL::DOUBLE AS q3, NULL::DOUBLE AS max_value FROM diagnoses
UNION ALL
SELECT 'diagnoses', 'icd_version', 'numeric', count(*) FILTER (WHERE "icd_version" IS NULL), min("icd_version"::DOUBLE), quantile_cont("icd_version"::DOUBLE, 0.25), quantile_cont("icd_version"::DOUBLE, 0.5), avg("icd_version"::DOUBLE), quantile_cont("icd_version"::DOUBLE, 0.75), max("icd_version"::DOUBLE) FROM diagnoses
