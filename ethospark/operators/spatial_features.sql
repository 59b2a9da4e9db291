-- Positions, distance and bearing of agent and target per distinct frame-score key.
WITH t AS ({build_tracks}),
k AS (SELECT DISTINCT video_id, video_frame AS frame, agent_id, target_id FROM frame_scores),
p AS (
    SELECT k.*, coalesce(a.x, 0.0) AS ax, coalesce(a.y, 0.0) AS ay, coalesce(b.x, 0.0) AS tx, coalesce(b.y, 0.0) AS ty
    FROM k
    LEFT JOIN t a ON a.video_id = k.video_id AND a.frame = k.frame AND a.mouse_id = k.agent_id
    LEFT JOIN t b ON b.video_id = k.video_id AND b.frame = k.frame AND b.mouse_id = k.target_id
)
SELECT video_id, frame, agent_id, target_id, ax, ay, tx, ty,
       sqrt((tx - ax) * (tx - ax) + (ty - ay) * (ty - ay)) AS distance, atan2(ty - ay, tx - ax) AS angle,
       sin(atan2(ty - ay, tx - ax)) AS angle_sin, cos(atan2(ty - ay, tx - ax)) AS angle_cos
FROM p
