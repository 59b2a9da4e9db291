-- Balanced weights squared and rescaled to mean one.
WITH w AS (SELECT class_id, action, n, pow(weight, 2.0) AS wp FROM ({balanced_weights}))
SELECT class_id, action, n, wp / avg(wp) OVER () AS weight FROM w
