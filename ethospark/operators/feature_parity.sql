-- Feature vectors with the agent's kinematics against those with animal 1's kinematics.
WITH a AS ({frame_features}),
k AS ({kinematic_features}),
b AS (
    SELECT a.video_id, a.frame, a.agent_id, a.target_id,
           CASE WHEN a.has_tracking
                THEN a.features[1:12] || [coalesce(k.speed_mean, 0.0), coalesce(k.speed_std, 0.0), coalesce(k.speed_max, 0.0),
                                          coalesce(k.speed_min, 0.0), coalesce(k.speed_median, 0.0), coalesce(k.accel_mean, 0.0),
                                          coalesce(k.accel_std, 0.0), coalesce(k.accel_max, 0.0), coalesce(k.accel_min, 0.0),
                                          coalesce(k.accel_median, 0.0)] || a.features[23:26]
                ELSE a.features END AS features
    FROM a LEFT JOIN k ON k.video_id = a.video_id AND k.frame = a.frame AND k.mouse_id = 1
),
d AS (
    SELECT a.video_id, a.frame, a.agent_id, a.target_id,
           list_transform(range(1, 27), lambda j: a.features[j] - b.features[j]) AS diff, b.features AS bf
    FROM a JOIN b ON a.video_id = b.video_id AND a.frame = b.frame AND a.agent_id = b.agent_id AND a.target_id = b.target_id
)
SELECT video_id, frame, agent_id, target_id,
       list_sum(list_transform(diff, lambda v: abs(v))) AS l1,
       sqrt(list_sum(list_transform(diff, lambda v: v * v))) AS l2,
       list_max(list_transform(diff, lambda v: abs(v))) AS max_diff,
       list_bool_and(list_transform(range(1, 27), lambda j: abs(diff[j]) <= 1e-8 + 1e-5 * abs(bf[j]))) AS all_close
FROM d
