-- Decided frames merged per pair: a bout continues while the action stays and the step is at most 20.
WITH d AS (
    SELECT video_id, agent_id, target_id, action, video_frame AS frame,
           lag(action) OVER w AS pa, lag(video_frame) OVER w AS pf
    FROM ({decide_actions})
    WINDOW w AS (PARTITION BY video_id, agent_id, target_id ORDER BY video_frame)
),
s AS (
    SELECT *, sum(CASE WHEN pf IS NULL OR pa <> action OR frame - pf > 20 THEN 1 ELSE 0 END)
              OVER (PARTITION BY video_id, agent_id, target_id ORDER BY frame) AS bout
    FROM d
)
SELECT video_id, agent_id, target_id, action, min(frame) AS start_frame, max(frame) + 1 AS stop_frame,
       count(*) AS n_frames
FROM s GROUP BY video_id, agent_id, target_id, action, bout
