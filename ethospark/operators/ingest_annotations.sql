-- Annotation rows of known videos with the video's lab and behaviour list.
SELECT a.video_id, v.lab_id, v.behaviors_labeled, a.agent_id, a.target_id, a.action, a.start_frame, a.stop_frame
FROM annotations a JOIN videos v ON a.video_id = v.video_id
