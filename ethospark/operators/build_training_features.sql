-- Label rows of vocabulary behaviours with class id and the 26-value vector at their keys.
WITH l AS (
    SELECT *, CAST(list_position(['approach', 'attack', 'avoid', 'chase', 'chaseattack', 'submit', 'rear', 'shepherd'],
                                 behavior) - 1 AS INTEGER) AS class_id
    FROM ({build_frame_labels})
),
t AS ({build_tracks}),
k AS ({kinematic_features}),
h AS (SELECT DISTINCT video_id, frame FROM t),
p AS (
    SELECT l.video_id, l.frame, l.agent_id, l.target_id, l.behavior, l.class_id, l.frame_position,
           coalesce(a.x, 0.0) AS ax, coalesce(a.y, 0.0) AS ay, coalesce(b.x, 0.0) AS tx, coalesce(b.y, 0.0) AS ty, a.frame IS NOT NULL AND b.frame IS NOT NULL AS both_present,
           h.frame IS NOT NULL AS has_tracking, k.speed_mean, k.speed_std, k.speed_max, k.speed_min, k.speed_median, k.accel_mean, k.accel_std, k.accel_max, k.accel_min, k.accel_median
    FROM l
    LEFT JOIN t a ON a.video_id = l.video_id AND a.frame = l.frame AND a.mouse_id = l.agent_id
    LEFT JOIN t b ON b.video_id = l.video_id AND b.frame = l.frame AND b.mouse_id = l.target_id
    LEFT JOIN k ON k.video_id = l.video_id AND k.frame = l.frame AND k.mouse_id = l.agent_id
    LEFT JOIN h ON h.video_id = l.video_id AND h.frame = l.frame
    WHERE l.class_id >= 0
)
SELECT video_id, frame, agent_id, target_id, behavior, class_id, frame_position,
       CASE WHEN has_tracking THEN [ax, ay, tx, ty, sqrt((tx - ax) * (tx - ax) + (ty - ay) * (ty - ay)), atan2(ty - ay, tx - ax), sin(atan2(ty - ay, tx - ax)), cos(atan2(ty - ay, tx - ax)), 0.0, 0.0, 0.0, 0.0, coalesce(speed_mean, 0.0), coalesce(speed_std, 0.0), coalesce(speed_max, 0.0), coalesce(speed_min, 0.0), coalesce(speed_median, 0.0), coalesce(accel_mean, 0.0), coalesce(accel_std, 0.0), coalesce(accel_max, 0.0), coalesce(accel_min, 0.0), coalesce(accel_median, 0.0), CASE WHEN both_present THEN sqrt((tx - ax) * (tx - ax) + (ty - ay) * (ty - ay)) ELSE 0.0 END, CASE WHEN both_present THEN atan2(ty - ay, tx - ax) ELSE 0.0 END, CASE WHEN both_present THEN sin(atan2(ty - ay, tx - ax)) ELSE 0.0 END, CASE WHEN both_present THEN cos(atan2(ty - ay, tx - ax)) ELSE 0.0 END] ELSE list_transform(range(26), lambda j: 0.0) END AS features,
       has_tracking
FROM p
