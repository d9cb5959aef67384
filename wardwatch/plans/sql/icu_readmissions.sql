WITH timed AS (SELECT DISTINCT subject_id, hadm_id, stay_id, intime, outtime FROM icustays
               WHERE hadm_id IS NOT NULL AND outtime >= intime),
opened AS (SELECT *, coalesce(max(outtime) OVER earlier >= intime, false) AS joins FROM timed
           WINDOW earlier AS (PARTITION BY subject_id, hadm_id ORDER BY intime, outtime, stay_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (SELECT *, sum(CASE WHEN joins THEN 0 ELSE 1 END) OVER (PARTITION BY subject_id, hadm_id
                       ORDER BY intime, outtime, stay_id ROWS UNBOUNDED PRECEDING)::BIGINT AS episode_no FROM opened),
episodes AS (SELECT subject_id, hadm_id, episode_no, min(intime) AS start_time, max(outtime) AS end_time,
                    count(*) AS n_stays FROM numbered GROUP BY ALL),
gaps AS (SELECT *, (epoch_us(start_time) - epoch_us(lag(end_time) OVER (PARTITION BY subject_id, hadm_id
                    ORDER BY episode_no)))::DOUBLE / 3600000000.0 AS hours_since_previous FROM episodes)
SELECT *, coalesce(hours_since_previous <= 48, false) AS readmission FROM gaps
