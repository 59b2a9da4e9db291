-- Event precision, recall and F per run by direct interval matching.
WITH p AS (SELECT * FROM ({conform_intervals}) WHERE agent_id IS NOT NULL AND target_id IS NOT NULL),
t AS (SELECT row_number() OVER () AS tid, * FROM annotations),
m AS (
    SELECT p.run_id, p.pred_id, t.tid
    FROM p JOIN t
      ON p.video_id = t.video_id AND p.agent_id = t.agent_id AND p.target_id = t.target_id AND p.action = t.action
     AND p.start_frame < t.stop_frame AND t.start_frame < p.stop_frame
),
ps AS (
    SELECT run_id, count(*) AS n_pred,
           count(*) FILTER (WHERE pred_id IN (SELECT pred_id FROM m)) AS m_pred
    FROM p GROUP BY run_id
),
ts AS (SELECT run_id, count(DISTINCT tid) AS m_truth FROM m GROUP BY run_id),
r AS (
    SELECT runs.run_id, coalesce(ps.n_pred, 0) AS n_pred, (SELECT count(*) FROM annotations) AS n_truth,
           coalesce(ps.m_pred, 0) AS m_pred, coalesce(ts.m_truth, 0) AS m_truth
    FROM (SELECT DISTINCT run_id FROM predictions) runs
    LEFT JOIN ps USING (run_id) LEFT JOIN ts USING (run_id)
),
q AS (
    SELECT run_id, n_pred, n_truth,
           CASE WHEN n_pred > 0 THEN m_pred / n_pred ELSE 0.0 END AS precision,
           CASE WHEN n_truth > 0 THEN m_truth / n_truth ELSE 0.0 END AS recall
    FROM r
)
SELECT run_id, CAST(n_pred AS BIGINT) AS n_pred, CAST(n_truth AS BIGINT) AS n_truth, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f_score
FROM q
