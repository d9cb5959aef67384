SELECT subject_id, anchor_age, CASE WHEN anchor_age < 40 THEN 'Under 40' WHEN anchor_age < 60 THEN '40-59' WHEN anchor_age < 80 THEN '60-79' WHEN anchor_age >= 80 THEN '80 and over' END AS age_band FROM patients
