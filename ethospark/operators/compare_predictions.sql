-- Event matching of every run against every other run standing in for truth.
WITH p AS (SELECT * FROM ({conform_intervals}) WHERE agent_id IS NOT NULL AND target_id IS NOT NULL),
m AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.pred_id AS pa, b.pred_id AS pb
    FROM p a JOIN p b
      ON a.video_id = b.video_id AND a.agent_id = b.agent_id AND a.target_id = b.target_id AND a.action = b.action
     AND a.start_frame < b.stop_frame AND b.start_frame < a.stop_frame AND a.run_id <> b.run_id
),
c AS (
    SELECT run_id, count(*) AS n_rows,
           count(*) FILTER (WHERE agent_id IS NOT NULL AND target_id IS NOT NULL) AS n_scored
    FROM ({conform_intervals}) GROUP BY run_id
),
pairs AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, a.n_rows AS rows_a, b.n_rows AS rows_b,
           a.n_scored AS sa, b.n_scored AS sb
    FROM c a JOIN c b ON a.run_id <> b.run_id
),
q AS (
    SELECT pr.*,
           CASE WHEN sa > 0 THEN (SELECT count(DISTINCT pa) FROM m WHERE m.run_a = pr.run_a AND m.run_b = pr.run_b) / sa
                ELSE 0.0 END AS precision,
           CASE WHEN sb > 0 THEN (SELECT count(DISTINCT pb) FROM m WHERE m.run_a = pr.run_a AND m.run_b = pr.run_b) / sb
                ELSE 0.0 END AS recall
    FROM pairs pr
)
SELECT run_a, run_b, rows_a, rows_b, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f_score
FROM q
