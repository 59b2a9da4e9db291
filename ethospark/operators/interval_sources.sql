-- Truth and every prediction run as one table with ids as text.
SELECT 'truth' AS source, video_id, CAST(agent_id AS VARCHAR) AS agent_id, CAST(target_id AS VARCHAR) AS target_id,
       action, start_frame, stop_frame
FROM annotations
UNION ALL
SELECT run_id, video_id, agent_id, target_id, action, start_frame, stop_frame FROM predictions
