-- Inverse effective number of samples (beta 0.9999), rescaled to mean one.
WITH e AS (
    SELECT class_id, action, n,
           CASE WHEN n > 0 THEN (1 - pow(0.9999, n)) / (1 - 0.9999) ELSE 1.0 END AS effective_n
    FROM ({class_counts})
)
SELECT class_id, action, n, effective_n, (1 / effective_n) / avg(1 / effective_n) OVER () AS weight FROM e
