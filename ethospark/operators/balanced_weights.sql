-- N / (K n_c) per class, 1 for empty classes.
SELECT class_id, action, n, CASE WHEN n > 0 THEN n_total / (k_present * n) ELSE 1.0 END AS weight
FROM ({class_counts})
