-- Frame F1 per run from the exploded-frame confusion counts.
WITH conf AS ({frame_confusion}),
lab AS (
    SELECT run_id, lab_id,
           avg(CASE WHEN 2 * tp + fn + fp > 0 THEN 2.0 * tp / (2 * tp + fn + fp) ELSE 0.0 END) AS score
    FROM conf GROUP BY run_id, lab_id
),
runs AS (SELECT DISTINCT run_id FROM predictions)
SELECT r.run_id, coalesce(s.score, 0.0) AS score, CAST(coalesce(s.n_labs, 0) AS BIGINT) AS n_labs
FROM runs r
LEFT JOIN (SELECT run_id, avg(score) AS score, count(*) AS n_labs FROM lab GROUP BY run_id) s USING (run_id)
