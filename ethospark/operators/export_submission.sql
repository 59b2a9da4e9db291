-- Submission bouts numbered densely in key order.
SELECT CAST(row_number() OVER (ORDER BY video_id, agent_id, target_id, action, start_frame) - 1 AS BIGINT) AS row_id,
       video_id, agent_id, target_id, action, start_frame, stop_frame
FROM ({bouts_from_scores})
