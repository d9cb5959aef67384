SELECT variable, n_missing, table_name, round_even((100.0::DOUBLE * n_missing / n_rows) * 10.0, 0) / 10.0 AS pct_missing
FROM (
SELECT 0 AS t_pos, 0 AS c_pos, 'subject_id' AS variable, count(*) FILTER (WHERE "subject_id" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 1 AS c_pos, 'hadm_id' AS variable, count(*) FILTER (WHERE "hadm_id" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 2 AS c_pos, 'admittime' AS variable, count(*) FILTER (WHERE "admittime" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 3 AS c_pos, 'dischtime' AS variable, count(*) FILTER (WHERE "dischtime" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 4 AS c_pos, 'deathtime' AS variable, count(*) FILTER (WHERE "deathtime" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 5 AS c_pos, 'admission_type' AS variable, count(*) FILTER (WHERE "admission_type" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 6 AS c_pos, 'admit_provider_id' AS variable, count(*) FILTER (WHERE "admit_provider_id" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 7 AS c_pos, 'admission_location' AS variable, count(*) FILTER (WHERE "admission_location" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 8 AS c_pos, 'discharge_location' AS variable, count(*) FILTER (WHERE "discharge_location" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 9 AS c_pos, 'insurance' AS variable, count(*) FILTER (WHERE "insurance" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 10 AS c_pos, 'language' AS variable, count(*) FILTER (WHERE "language" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 11 AS c_pos, 'marital_status' AS variable, count(*) FILTER (WHERE "marital_status" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 12 AS c_pos, 'race' AS variable, count(*) FILTER (WHERE "race" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 13 AS c_pos, 'edregtime' AS variable, count(*) FILTER (WHERE "edregtime" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 14 AS c_pos, 'edouttime' AS variable, count(*) FILTER (WHERE "edouttime" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
UNION ALL
SELECT 0 AS t_pos, 15 AS c_pos, 'hospital_expire_flag' AS variable, count(*) FILTER (WHERE "hospital_expire_flag" IS NULL) AS n_missing, 'admissions' AS table_name, count(*) AS n_rows FROM admissions
) m WHERE n_missing > 0 ORDER BY t_pos, n_missing DESC, c_pos
