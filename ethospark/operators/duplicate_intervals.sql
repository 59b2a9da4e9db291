-- Intervals occurring more than once per source (NULL ids compare equal).
SELECT source, video_id, agent_id, target_id, action, start_frame, stop_frame, count(*) AS n
FROM ({interval_sources}) GROUP BY ALL HAVING count(*) > 1
