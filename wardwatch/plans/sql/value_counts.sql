SELECT icd_version, count(*) AS n FROM diagnoses WHERE icd_version IS NOT NULL GROUP BY icd_version ORDER BY icd_version
