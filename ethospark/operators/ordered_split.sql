-- The first 80 percent of training rows in key order train, the rest validate.
WITH f AS (
    SELECT video_id, frame, agent_id, target_id, class_id, frame_position, features,
           row_number() OVER (ORDER BY video_id, frame, agent_id, target_id, class_id, frame_position) - 1 AS i,
           count(*) OVER () AS n
    FROM ({build_training_features})
)
SELECT video_id, frame, agent_id, target_id, class_id, frame_position, features,
       CASE WHEN i < floor(n * 0.8) THEN 'train' ELSE 'validation' END AS split
FROM f
