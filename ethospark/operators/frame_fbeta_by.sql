-- Frame F1 recomputed on each action, video and lab slice of each run, by
-- exploding frames: both sides are restricted to the slice value first.
WITH allowed AS ({allow_list}),
truth AS (
    SELECT a.video_id, v.lab_id, a.agent_id, a.target_id, a.action, a.start_frame, a.stop_frame
    FROM annotations a JOIN videos v ON a.video_id = v.video_id
),
preds AS (
    SELECT p.*, v.lab_id FROM ({conform_intervals}) p LEFT JOIN videos v ON p.video_id = v.video_id
),
kept AS (
    SELECT p.* FROM preds p
    WHERE p.agent_id IS NOT NULL AND p.target_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM allowed w WHERE w.video_id = p.video_id AND w.agent_id = p.agent_id
                  AND w.target_id = p.target_id AND w.action = p.action)
),
runs AS (SELECT DISTINCT run_id FROM predictions),
slices AS (
    SELECT r.run_id, 'action' AS level, t.action AS slice_key FROM runs r, (SELECT DISTINCT action FROM truth) t
    UNION SELECT run_id, 'action', action FROM preds
    UNION SELECT r.run_id, 'video', CAST(t.video_id AS VARCHAR) FROM runs r, (SELECT DISTINCT video_id FROM truth) t
    UNION SELECT run_id, 'video', CAST(video_id AS VARCHAR) FROM preds
    UNION SELECT r.run_id, 'lab', t.lab_id FROM runs r, (SELECT DISTINCT lab_id FROM truth) t
    UNION SELECT run_id, 'lab', lab_id FROM preds WHERE lab_id IS NOT NULL
),
t_frames AS (
    SELECT DISTINCT video_id, lab_id, agent_id, target_id, action, unnest(range(start_frame, stop_frame)) AS frame
    FROM truth
),
p_frames AS (
    SELECT DISTINCT run_id, video_id, lab_id, agent_id, target_id, action, unnest(range(start_frame, stop_frame)) AS frame
    FROM kept
),
-- slice-restricted keys: truth keys of the slice, and kept prediction keys of the
-- slice whose video has truth rows within the slice
t_keys AS (
    SELECT 'action' AS level, action AS slice_key, video_id, lab_id, action FROM truth
    UNION SELECT 'video', CAST(video_id AS VARCHAR), video_id, lab_id, action FROM truth
    UNION SELECT 'lab', lab_id, video_id, lab_id, action FROM truth
),
p_keys AS (
    SELECT DISTINCT k.run_id, s.level, s.slice_key, k.video_id, k.lab_id, k.action
    FROM kept k
    JOIN (SELECT 'action' AS level, action AS slice_key, video_id FROM truth
          UNION SELECT 'video', CAST(video_id AS VARCHAR), video_id FROM truth
          UNION SELECT 'lab', lab_id, video_id FROM truth) s
      ON k.video_id = s.video_id
     AND ((s.level = 'action' AND k.action = s.slice_key)
          OR (s.level = 'video' AND CAST(k.video_id AS VARCHAR) = s.slice_key)
          OR (s.level = 'lab' AND k.lab_id = s.slice_key))
),
groups AS (
    SELECT r.run_id, t.level, t.slice_key, t.lab_id, t.action FROM runs r, t_keys t
    UNION SELECT run_id, level, slice_key, lab_id, action FROM p_keys
),
t_cnt AS (
    SELECT k.level, k.slice_key, k.lab_id, k.action, count(*) AS n
    FROM (SELECT DISTINCT level, slice_key, video_id, lab_id, action FROM t_keys) k
    JOIN t_frames f ON f.video_id = k.video_id AND f.action = k.action
    GROUP BY ALL
),
p_cnt AS (
    SELECT k.run_id, k.level, k.slice_key, k.lab_id, k.action, count(*) AS n
    FROM p_keys k JOIN p_frames f ON f.run_id = k.run_id AND f.video_id = k.video_id AND f.action = k.action
    GROUP BY ALL
),
tp_cnt AS (
    SELECT k.run_id, k.level, k.slice_key, k.lab_id, k.action, count(*) AS n
    FROM p_keys k
    JOIN p_frames f ON f.run_id = k.run_id AND f.video_id = k.video_id AND f.action = k.action
    JOIN t_frames t ON t.video_id = f.video_id AND t.agent_id = f.agent_id AND t.target_id = f.target_id
                   AND t.action = f.action AND t.frame = f.frame
    GROUP BY ALL
),
f AS (
    SELECT g.run_id, g.level, g.slice_key, g.lab_id,
           coalesce(tp.n, 0) AS tp, coalesce(p.n, 0) - coalesce(tp.n, 0) AS fp, coalesce(t.n, 0) - coalesce(tp.n, 0) AS fn
    FROM groups g
    LEFT JOIN tp_cnt tp USING (run_id, level, slice_key, lab_id, action)
    LEFT JOIN p_cnt p USING (run_id, level, slice_key, lab_id, action)
    LEFT JOIN t_cnt t USING (level, slice_key, lab_id, action)
),
lab AS (
    SELECT run_id, level, slice_key, lab_id,
           avg(CASE WHEN 2 * tp + fn + fp > 0 THEN 2.0 * tp / (2 * tp + fn + fp) ELSE 0.0 END) AS score
    FROM f GROUP BY ALL
),
scored AS (SELECT run_id, level, slice_key, avg(score) AS score FROM lab GROUP BY ALL),
rows AS (
    SELECT s.run_id, s.level, s.slice_key, coalesce(x.score, 0.0) AS score
    FROM slices s LEFT JOIN scored x USING (run_id, level, slice_key)
    WHERE s.slice_key IS NOT NULL
)
SELECT * FROM rows
UNION ALL
SELECT run_id, level, 'mean', avg(score) FROM rows GROUP BY run_id, level
