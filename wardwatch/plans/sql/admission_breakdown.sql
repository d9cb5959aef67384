SELECT admission_type, count(*) AS n_patients,
       CASE WHEN count(in_hospital_death) = count(*) THEN count(*) FILTER (WHERE in_hospital_death) END AS n_deaths,
       round_even((100.0::DOUBLE * (CASE WHEN count(in_hospital_death) = count(*) THEN count(*) FILTER (WHERE in_hospital_death) END) / count(*)) * 10.0, 0) / 10.0 AS mortality_pct
FROM (SELECT * EXCLUDE (rn) FROM (
  SELECT c.*, row_number() OVER (PARTITION BY subject_id ORDER BY stay_id, dischtime NULLS LAST, hadm_id NULLS FIRST, stay_id NULLS FIRST, first_careunit NULLS FIRST, last_careunit NULLS FIRST, intime NULLS FIRST, outtime NULLS FIRST, los NULLS FIRST, admittime NULLS FIRST, dischtime NULLS FIRST, admission_type NULLS FIRST, discharge_location NULLS FIRST, hospital_expire_flag NULLS FIRST, race NULLS FIRST, insurance NULLS FIRST, gender NULLS FIRST, anchor_age NULLS FIRST, hospital_los NULLS FIRST, in_hospital_death NULLS FIRST, age_band NULLS FIRST) AS rn FROM (SELECT i.subject_id, i.hadm_id, i.stay_id, i.first_careunit, i.last_careunit, i.intime, i.outtime, i.los,
       a.admittime, a.dischtime, a.admission_type, a.discharge_location, a.hospital_expire_flag, a.race, a.insurance,
       p.gender, p.anchor_age,
       ((epoch_us(a.dischtime) - epoch_us(a.admittime))::DOUBLE / 86400000000.0) AS hospital_los,
       (a.hospital_expire_flag = 1) AS in_hospital_death,
       CASE WHEN p.anchor_age < 40 THEN 'Under 40' WHEN p.anchor_age < 60 THEN '40-59' WHEN p.anchor_age < 80 THEN '60-79' WHEN p.anchor_age >= 80 THEN '80 and over' END AS age_band
FROM icustays i
LEFT JOIN admissions a ON i.subject_id = a.subject_id AND i.hadm_id = a.hadm_id
LEFT JOIN patients p ON i.subject_id = p.subject_id) c
) WHERE rn = 1) s GROUP BY admission_type
ORDER BY n_patients DESC, admission_type ASC NULLS LAST
