WITH rows_of AS (SELECT hadm_id, icd_version, icd_code,
                        coalesce((icd_version = 10 AND icd_code IN ('I46', 'I460', 'I461', 'I462', 'I469'))
                                 OR (icd_version = 9 AND icd_code = '4275'), false) AS defines
                 FROM diagnoses WHERE hadm_id IS NOT NULL),
marked AS (SELECT *, bool_or(defines) OVER (PARTITION BY hadm_id) AS is_case FROM rows_of),
totals AS (SELECT icd_version, count(DISTINCT hadm_id) AS n, count(DISTINCT hadm_id) FILTER (is_case) AS n_case
           FROM marked GROUP BY icd_version),
carried AS (SELECT icd_version, icd_code, count(DISTINCT hadm_id) AS n_admissions,
                   count(DISTINCT hadm_id) FILTER (is_case) AS n_cases
            FROM marked WHERE NOT defines AND icd_version IS NOT NULL AND icd_code IS NOT NULL GROUP BY icd_version, icd_code)
SELECT icd_version, icd_code, n_admissions, n_cases,
       (n_cases * (n - n_case - n_admissions + n_cases))::DOUBLE
       / nullif((n_admissions - n_cases) * (n_case - n_cases), 0) AS odds_ratio
FROM carried JOIN totals USING (icd_version)
