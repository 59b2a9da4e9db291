-- The 26-value feature vector per distinct frame-score key (zeros without tracking).
WITH s AS ({spatial_features}),
i AS ({interaction_features}),
k AS ({kinematic_features}),
h AS (SELECT DISTINCT video_id, frame FROM ({build_tracks}))
SELECT s.video_id, s.frame, s.agent_id, s.target_id,
       CASE WHEN h.frame IS NOT NULL THEN [s.ax, s.ay, s.tx, s.ty, s.distance, s.angle, s.angle_sin, s.angle_cos, 0.0, 0.0, 0.0, 0.0, coalesce(k.speed_mean, 0.0), coalesce(k.speed_std, 0.0), coalesce(k.speed_max, 0.0), coalesce(k.speed_min, 0.0), coalesce(k.speed_median, 0.0), coalesce(k.accel_mean, 0.0), coalesce(k.accel_std, 0.0), coalesce(k.accel_max, 0.0), coalesce(k.accel_min, 0.0), coalesce(k.accel_median, 0.0), i.distance, i.angle, i.angle_sin, i.angle_cos]
            ELSE list_transform(range(26), lambda j: 0.0) END AS features,
       h.frame IS NOT NULL AS has_tracking
FROM s
JOIN i ON i.video_id = s.video_id AND i.frame = s.frame AND i.agent_id = s.agent_id AND i.target_id = s.target_id
LEFT JOIN k ON k.video_id = s.video_id AND k.frame = s.frame AND k.mouse_id = s.agent_id
LEFT JOIN h ON h.video_id = s.video_id AND h.frame = s.frame
