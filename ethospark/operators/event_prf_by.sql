-- Event precision, recall and F per action and per video slice of each run,
-- by direct interval matching.
WITH p AS (SELECT * FROM ({conform_intervals}) WHERE agent_id IS NOT NULL AND target_id IS NOT NULL),
t AS (SELECT row_number() OVER () AS tid, * FROM annotations),
m AS (
    SELECT p.run_id, p.pred_id, t.tid
    FROM p JOIN t
      ON p.video_id = t.video_id AND p.agent_id = t.agent_id AND p.target_id = t.target_id AND p.action = t.action
     AND p.start_frame < t.stop_frame AND t.start_frame < p.stop_frame
),
runs AS (SELECT DISTINCT run_id FROM predictions),
pv AS (
    SELECT run_id, 'action' AS level, action AS slice_key, pred_id FROM p
    UNION ALL SELECT run_id, 'video', CAST(video_id AS VARCHAR), pred_id FROM p
),
tv AS (
    SELECT 'action' AS level, action AS slice_key, tid FROM t
    UNION ALL SELECT 'video', CAST(video_id AS VARCHAR), tid FROM t
),
keys AS (
    SELECT r.run_id, x.level, x.slice_key FROM runs r, (SELECT DISTINCT level, slice_key FROM tv) x
    UNION SELECT DISTINCT run_id, level, slice_key FROM pv
),
ps AS (
    SELECT run_id, level, slice_key, count(*) AS n_pred,
           count(*) FILTER (WHERE pred_id IN (SELECT pred_id FROM m)) AS m_pred
    FROM pv GROUP BY ALL
),
tn AS (SELECT level, slice_key, count(*) AS n_truth FROM tv GROUP BY ALL),
tm AS (
    SELECT m.run_id, tv.level, tv.slice_key, count(DISTINCT m.tid) AS m_truth
    FROM m JOIN tv ON m.tid = tv.tid GROUP BY ALL
),
r AS (
    SELECT k.run_id, k.level, k.slice_key, coalesce(ps.n_pred, 0) AS n_pred, coalesce(ps.m_pred, 0) AS m_pred,
           coalesce(tn.n_truth, 0) AS n_truth, coalesce(tm.m_truth, 0) AS m_truth
    FROM keys k LEFT JOIN ps USING (run_id, level, slice_key) LEFT JOIN tn USING (level, slice_key)
    LEFT JOIN tm USING (run_id, level, slice_key)
),
q AS (
    SELECT run_id, level, slice_key, n_pred = 0 OR n_truth = 0 AS one_sided,
           CASE WHEN n_pred > 0 THEN m_pred / n_pred ELSE 0.0 END AS p,
           CASE WHEN n_truth > 0 THEN m_truth / n_truth ELSE 0.0 END AS rc
    FROM r
)
SELECT run_id, level, slice_key,
       CASE WHEN one_sided THEN 0.0 ELSE p END AS precision,
       CASE WHEN one_sided THEN 0.0 ELSE rc END AS recall,
       CASE WHEN one_sided OR p + rc = 0 THEN 0.0 ELSE 2 * p * rc / (p + rc) END AS f_score
FROM q
