-- Bouts from decided frames: gap 20, minimum 1 frame, pieces of at most 200 frames.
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
),
b AS (
    SELECT video_id, agent_id, target_id, action, min(frame) AS s, max(frame) + 1 AS e
    FROM s GROUP BY video_id, agent_id, target_id, action, bout
)
SELECT video_id, agent_id, target_id, action, piece AS start_frame, least(piece + 200, e) AS stop_frame
FROM (SELECT *, unnest(range(s, e, 200)) AS piece FROM b)
