-- Annotation rows of known videos whose key is in the video's allow-list.
SELECT a.video_id, a.agent_id, a.target_id, a.action, a.start_frame, a.stop_frame
FROM annotations a
JOIN ({allow_list}) w
  ON a.video_id = w.video_id AND a.agent_id = w.agent_id AND a.target_id = w.target_id AND a.action = w.action
WHERE a.video_id IN (SELECT video_id FROM videos)
