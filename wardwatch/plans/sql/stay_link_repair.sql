WITH judged AS (
    SELECT s.*, EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id) AS given,
           (SELECT count(DISTINCT a.hadm_id) FROM admissions a WHERE a.subject_id = s.subject_id
            AND s.intime >= a.admittime - INTERVAL 6 HOUR AND s.intime <= a.dischtime) AS n,
           (SELECT min(a.hadm_id) FROM admissions a WHERE a.subject_id = s.subject_id
            AND s.intime >= a.admittime - INTERVAL 6 HOUR AND s.intime <= a.dischtime) AS candidate
    FROM icustays s)
SELECT * EXCLUDE (given, n, candidate),
       CASE WHEN given THEN 'given' WHEN n = 1 THEN 'repaired' WHEN n > 1 THEN 'ambiguous' ELSE 'none' END AS link,
       CASE WHEN given THEN hadm_id WHEN n = 1 THEN candidate END AS linked_hadm_id
FROM judged
