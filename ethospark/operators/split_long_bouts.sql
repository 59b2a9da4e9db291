-- Bouts cut into consecutive pieces of at most 200 frames.
SELECT video_id, agent_id, target_id, action, s AS start_frame, least(s + 200, stop_frame) AS stop_frame,
       CAST((s - b_start) / 200 AS INTEGER) AS piece
FROM (
    SELECT *, start_frame AS b_start, unnest(range(start_frame, stop_frame, 200)) AS s
    FROM ({frames_to_bouts})
)
