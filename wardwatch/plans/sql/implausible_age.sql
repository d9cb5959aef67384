SELECT subject_id, anchor_age, 'Age outside 18-120' AS flag FROM patients WHERE anchor_age < 18 OR anchor_age > 120
