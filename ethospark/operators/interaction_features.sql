-- Distance and bearing where both animals have a track row at the frame, else zeros.
WITH t AS ({build_tracks}),
k AS (SELECT DISTINCT video_id, video_frame AS frame, agent_id, target_id FROM frame_scores),
p AS (
    SELECT k.*, a.x AS ax, a.y AS ay, b.x AS tx, b.y AS ty, a.frame IS NOT NULL AND b.frame IS NOT NULL AS both_present
    FROM k
    LEFT JOIN t a ON a.video_id = k.video_id AND a.frame = k.frame AND a.mouse_id = k.agent_id
    LEFT JOIN t b ON b.video_id = k.video_id AND b.frame = k.frame AND b.mouse_id = k.target_id
)
SELECT video_id, frame, agent_id, target_id, both_present,
       CASE WHEN both_present THEN sqrt((tx - ax) * (tx - ax) + (ty - ay) * (ty - ay)) ELSE 0.0 END AS distance,
       CASE WHEN both_present THEN atan2(ty - ay, tx - ax) ELSE 0.0 END AS angle,
       CASE WHEN both_present THEN sin(atan2(ty - ay, tx - ax)) ELSE 0.0 END AS angle_sin,
       CASE WHEN both_present THEN cos(atan2(ty - ay, tx - ax)) ELSE 0.0 END AS angle_cos
FROM p
