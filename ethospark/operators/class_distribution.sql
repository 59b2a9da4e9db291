-- Share of label rows per class.
SELECT class_id, action, n, CASE WHEN n_total > 0 THEN 100.0 * n / n_total ELSE 0.0 END AS percent
FROM ({class_counts})
