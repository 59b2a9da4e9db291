-- Augmentation multiplier per class (factor 3.0).
SELECT class_id, action, n,
       CASE WHEN n < 1000 THEN 3.0 WHEN n < 5000 THEN 2.25 WHEN n < 0.1 * n_max THEN 1.5 ELSE 1.0 END AS multiplier
FROM ({class_counts})
