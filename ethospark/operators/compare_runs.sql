-- Behaviour counts of run 'baseline_t005' against run 'smote_t015'.
WITH c AS (
    SELECT action, count(*) FILTER (WHERE run_id = 'baseline_t005') AS b, count(*) FILTER (WHERE run_id = 'smote_t015') AS a
    FROM predictions WHERE run_id IN ('baseline_t005', 'smote_t015') GROUP BY action
),
v AS (SELECT unnest(['approach', 'attack', 'avoid', 'chase', 'chaseattack', 'submit', 'rear', 'shepherd']) AS action),
r AS (SELECT coalesce(v.action, c.action) AS action, coalesce(c.b, 0) AS b, coalesce(c.a, 0) AS a
      FROM v FULL OUTER JOIN c ON v.action = c.action)
SELECT action, CAST(b AS BIGINT) AS count_before, CAST(a AS BIGINT) AS count_after,
       CASE WHEN b > 0 THEN 100.0 * (a - b) / b WHEN a > 0 THEN CAST('Infinity' AS DOUBLE) ELSE 0.0 END AS pct_change,
       b = 0 AS missing_before, a = 0 AS missing_after
FROM r
