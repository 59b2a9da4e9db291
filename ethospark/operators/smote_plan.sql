-- Oversampling eligibility and quota per class (ratio 0.3).
SELECT class_id, action, n, n < 1000 OR n < 0.1 * n_max AS eligible,
       CAST(CASE WHEN NOT (n < 1000 OR n < 0.1 * n_max) THEN 0
                 ELSE greatest(CASE WHEN n = 0 THEN 500
                                    WHEN n < 1000 THEN floor(n_max * 0.3) - n
                                    ELSE floor(n_max * 0.3) - n END, 0) END AS BIGINT) AS needed,
       n >= 2 AS has_seeds
FROM ({class_counts})
