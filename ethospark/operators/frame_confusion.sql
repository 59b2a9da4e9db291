-- Frame confusion counts by exploding every interval into its frames.
-- Tables: annotations, predictions, videos.
WITH allowed AS ({allow_list}),
truth AS (
    SELECT a.video_id, v.lab_id, a.agent_id, a.target_id, a.action, a.start_frame, a.stop_frame
    FROM annotations a JOIN videos v ON a.video_id = v.video_id
),
preds AS ({conform_intervals}),
kept AS (
    SELECT p.*, v.lab_id
    FROM preds p
    JOIN videos v ON p.video_id = v.video_id
    WHERE p.agent_id IS NOT NULL AND p.target_id IS NOT NULL
      AND p.video_id IN (SELECT video_id FROM truth)
      AND EXISTS (SELECT 1 FROM allowed w WHERE w.video_id = p.video_id AND w.agent_id = p.agent_id
                  AND w.target_id = p.target_id AND w.action = p.action)
),
t_frames AS (
    SELECT DISTINCT video_id, lab_id, agent_id, target_id, action, unnest(range(start_frame, stop_frame)) AS frame
    FROM truth
),
p_frames AS (
    SELECT DISTINCT run_id, video_id, lab_id, agent_id, target_id, action, unnest(range(start_frame, stop_frame)) AS frame
    FROM kept
),
runs AS (SELECT DISTINCT run_id FROM predictions),
groups AS (
    SELECT r.run_id, t.lab_id, t.action FROM runs r, (SELECT DISTINCT lab_id, action FROM truth) t
    UNION
    SELECT DISTINCT run_id, lab_id, action FROM kept
),
tp AS (
    SELECT p.run_id, p.lab_id, p.action, count(*) AS n
    FROM p_frames p JOIN t_frames t USING (video_id, lab_id, agent_id, target_id, action, frame)
    GROUP BY ALL
),
pc AS (SELECT run_id, lab_id, action, count(*) AS n FROM p_frames GROUP BY ALL),
tc AS (SELECT lab_id, action, count(*) AS n FROM t_frames GROUP BY ALL)
SELECT g.run_id, g.lab_id, g.action,
    CAST(coalesce(tp.n, 0) AS BIGINT) AS tp,
    CAST(coalesce(pc.n, 0) - coalesce(tp.n, 0) AS BIGINT) AS fp,
    CAST(coalesce(tc.n, 0) - coalesce(tp.n, 0) AS BIGINT) AS fn
FROM groups g
LEFT JOIN tp USING (run_id, lab_id, action)
LEFT JOIN pc USING (run_id, lab_id, action)
LEFT JOIN tc USING (lab_id, action)
