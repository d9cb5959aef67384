WITH timed AS (SELECT DISTINCT subject_id, hadm_id, stay_id, intime, outtime, last_careunit FROM icustays
               WHERE hadm_id IS NOT NULL AND outtime >= intime),
opened AS (SELECT *, coalesce(max(outtime) OVER earlier >= intime, false) AS joins FROM timed
           WINDOW earlier AS (PARTITION BY subject_id, hadm_id ORDER BY intime, outtime, stay_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY subject_id, hadm_id
                       ORDER BY intime, outtime, stay_id ROWS UNBOUNDED PRECEDING) AS episode_no FROM opened),
last_stays AS (SELECT *, min(intime) OVER e AS start_time, row_number() OVER (e ORDER BY outtime DESC, stay_id DESC) AS n
               FROM numbered WINDOW e AS (PARTITION BY subject_id, hadm_id, episode_no)),
episodes AS (SELECT subject_id, hadm_id, last_careunit AS care_unit, outtime AS end_time,
                    coalesce(epoch_us(lead(start_time) OVER (PARTITION BY subject_id, hadm_id ORDER BY episode_no))
                             - epoch_us(outtime) <= 48 * 3600000000, false) AS returned
             FROM last_stays WHERE n = 1),
discharges AS (SELECT * FROM episodes e WHERE NOT EXISTS (SELECT 1 FROM admissions a
               WHERE a.subject_id = e.subject_id AND a.hadm_id = e.hadm_id AND a.deathtime <= e.end_time)),
counts AS (SELECT care_unit, count(*) AS n_discharges,
                  count(*) FILTER (hour(end_time) >= 22 OR hour(end_time) < 7) AS n_night,
                  count(*) FILTER (returned) AS n_returns FROM discharges GROUP BY care_unit)
SELECT *, round_even(100.0::DOUBLE * n_night / n_discharges * 10, 0) / 10 AS night_pct,
       round_even(100.0::DOUBLE * n_returns / n_discharges * 10, 0) / 10 AS return_pct FROM counts
