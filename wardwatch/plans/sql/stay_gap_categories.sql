WITH pairs AS (SELECT i.subject_id, i.hadm_id, i.stay_id, a.admittime, a.dischtime, i.intime, i.outtime,
       ((epoch_us(a.admittime) - epoch_us(i.intime))::DOUBLE / 3600000000.0) AS gap_hours_intime,
       ((epoch_us(i.outtime) - epoch_us(a.dischtime))::DOUBLE / 3600000000.0) AS gap_hours_outtime
FROM icustays i JOIN admissions a ON i.hadm_id = a.hadm_id
WHERE i.intime < a.admittime OR i.outtime > a.dischtime),
c AS (
  SELECT 0 AS pos, subject_id, gap_hours_intime AS gap FROM pairs WHERE gap_hours_intime > 0 AND gap_hours_intime <= 6
  UNION ALL SELECT 1, subject_id, gap_hours_intime FROM pairs WHERE gap_hours_intime > 6
  UNION ALL SELECT 2, subject_id, gap_hours_outtime FROM pairs WHERE gap_hours_outtime > 0 AND gap_hours_outtime <= 6
  UNION ALL SELECT 3, subject_id, gap_hours_outtime FROM pairs WHERE gap_hours_outtime > 6
),
labels(pos, category) AS (VALUES (0, 'start_before_admission_up_to_6h'), (1, 'start_before_admission_over_6h'),
                                 (2, 'end_after_discharge_up_to_6h'), (3, 'end_after_discharge_over_6h'))
SELECT l.category, count(c.pos) AS n_pairs, count(DISTINCT c.subject_id) AS n_subjects, max(c.gap) AS max_gap_hours
FROM labels l LEFT JOIN c ON l.pos = c.pos GROUP BY l.pos, l.category ORDER BY l.pos
