-- Annotation rows of the five training videos with the smallest ids.
SELECT video_id, agent_id, target_id, action, start_frame, stop_frame FROM annotations
WHERE video_id IN (SELECT video_id FROM videos WHERE split = 'train' ORDER BY video_id LIMIT 5)
