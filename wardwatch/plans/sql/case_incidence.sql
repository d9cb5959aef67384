WITH excluded AS (SELECT i.subject_id FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
                  WHERE (i.intime < a.admittime OR i.outtime > a.dischtime)
                    AND ((epoch_us(a.admittime) - epoch_us(i.intime)) < -21600000000 OR (epoch_us(i.outtime) - epoch_us(a.dischtime)) < -21600000000)),
population AS (SELECT a.* FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
               WHERE p.anchor_age >= 18 AND a.subject_id NOT IN (SELECT subject_id FROM excluded)),
cases AS (SELECT DISTINCT p.hadm_id FROM population p JOIN diagnoses d ON p.subject_id = d.subject_id AND p.hadm_id = d.hadm_id
          WHERE (d.icd_version = 10 AND d.icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469')) OR (d.icd_version = 9 AND d.icd_code = '4275')),
deaths AS (SELECT DISTINCT hadm_id FROM population WHERE hospital_expire_flag = 1),
scopes AS (SELECT DISTINCT 'total' AS scope, NULL AS admission_type, hadm_id FROM population
           UNION ALL SELECT DISTINCT 'type', admission_type, hadm_id FROM population),
counts AS (SELECT scope, admission_type, count(*) AS n_admissions,
                  count(*) FILTER (hadm_id IN (FROM cases)) AS n_cases,
                  count(*) FILTER (hadm_id IN (FROM cases) AND hadm_id IN (FROM deaths)) AS n_case_deaths
           FROM scopes GROUP BY scope, admission_type)
SELECT *, 1000.0 * n_cases / nullif(n_admissions, 0) AS cases_per_1000,
       round_even(100.0::DOUBLE * (n_cases - n_case_deaths) / nullif(n_cases, 0) * 10, 0) / 10 AS survival_pct
FROM counts
