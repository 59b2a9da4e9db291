-- Frame overlap per run, video and action, pooled over pairs, by exploding frames.
WITH tf AS (SELECT DISTINCT video_id, action, unnest(range(start_frame, stop_frame)) AS frame FROM annotations),
pf AS (SELECT DISTINCT run_id, video_id, action, unnest(range(start_frame, stop_frame)) AS frame FROM predictions),
runs AS (SELECT DISTINCT run_id FROM predictions),
g AS (
    SELECT r.run_id, t.video_id, t.action FROM runs r, (SELECT DISTINCT video_id, action FROM annotations) t
    UNION SELECT DISTINCT run_id, video_id, action FROM predictions
),
tp AS (SELECT run_id, video_id, action, count(*) AS n FROM pf JOIN tf USING (video_id, action, frame) GROUP BY ALL),
pc AS (SELECT run_id, video_id, action, count(*) AS n FROM pf GROUP BY ALL),
tc AS (SELECT video_id, action, count(*) AS n FROM tf GROUP BY ALL),
c AS (
    SELECT g.run_id, g.video_id, g.action,
           coalesce(tp.n, 0) AS tp, coalesce(pc.n, 0) - coalesce(tp.n, 0) AS fp, coalesce(tc.n, 0) - coalesce(tp.n, 0) AS fn
    FROM g LEFT JOIN tp USING (run_id, video_id, action) LEFT JOIN pc USING (run_id, video_id, action)
    LEFT JOIN tc USING (video_id, action)
),
q AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
    FROM c
)
SELECT run_id, video_id, action, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
FROM q
