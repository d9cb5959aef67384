WITH newest AS (SELECT subject_id, hadm_id, admittime, dischtime, deathtime FROM admission_deliveries
                QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY delivery_seq DESC) = 1),
pairs AS (SELECT a.subject_id, a.hadm_id, b.hadm_id AS later_hadm_id,
                 CASE WHEN a.dischtime IS NOT NULL AND b.dischtime IS NOT NULL
                      THEN (epoch_us(least(a.dischtime, b.dischtime)) - epoch_us(b.admittime))::DOUBLE / 3600000000.0 END AS hours,
                 coalesce(a.deathtime < b.admittime, false) AS after_death
          FROM newest a JOIN newest b ON a.subject_id = b.subject_id
               AND (a.admittime < b.admittime OR (a.admittime = b.admittime AND a.hadm_id < b.hadm_id)))
SELECT subject_id, hadm_id, later_hadm_id, CASE WHEN hours > 0 THEN hours END AS overlap_hours, after_death
FROM pairs WHERE hours > 0 OR after_death
