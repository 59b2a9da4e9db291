-- Distinct action texts with their class id and row counts per table.
WITH a AS (
    SELECT action, 1 AS t, 0 AS p FROM annotations UNION ALL SELECT action, 0, 1 FROM predictions
)
SELECT action,
       CAST(list_position(['approach', 'attack', 'avoid', 'chase', 'chaseattack', 'submit', 'rear', 'shepherd'],
                          action) - 1 AS INTEGER) AS class_id,
       CAST(sum(t) AS BIGINT) AS n_truth, CAST(sum(p) AS BIGINT) AS n_predicted
FROM a WHERE action IS NOT NULL GROUP BY action
