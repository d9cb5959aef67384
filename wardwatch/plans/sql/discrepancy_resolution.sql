WITH per_id AS (SELECT hadm_id, count(*) AS n_deliveries,
                       min(delivery_seq) FILTER (discharge_location IS NULL) AS raised_seq,
                       max(delivery_seq) FILTER (discharge_location IS NULL) AS last_null, max(delivery_seq) AS last_seq
                FROM admission_deliveries GROUP BY hadm_id),
answers AS (SELECT p.*, (SELECT min(d.delivery_seq) FROM admission_deliveries d
                         WHERE d.hadm_id = p.hadm_id AND d.delivery_seq > p.last_null) AS resolved_seq
            FROM per_id p WHERE raised_seq IS NOT NULL)
SELECT a.hadm_id, a.n_deliveries, a.raised_seq, CASE WHEN a.resolved_seq IS NULL THEN 'open' ELSE 'resolved' END AS status,
       a.resolved_seq, l.discharge_location,
       (epoch_us(s.loaded_at) - epoch_us(r.loaded_at))::DOUBLE / 86400000000.0 AS days_to_resolve
FROM answers a
JOIN admission_deliveries l ON l.delivery_seq = a.last_seq
JOIN admission_deliveries r ON r.delivery_seq = a.raised_seq
LEFT JOIN admission_deliveries s ON s.delivery_seq = a.resolved_seq
