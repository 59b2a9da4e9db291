-- Every (prediction, truth row) pair of one key sharing at least one frame.
WITH p AS ({conform_intervals})
SELECT p.run_id, p.pred_id, p.video_id, p.agent_id, p.target_id, p.action,
       t.start_frame AS truth_start, t.stop_frame AS truth_stop,
       p.start_frame AS pred_start, p.stop_frame AS pred_stop
FROM p JOIN annotations t
  ON p.video_id = t.video_id AND p.agent_id = t.agent_id AND p.target_id = t.target_id AND p.action = t.action
 AND p.start_frame < t.stop_frame AND t.start_frame < p.stop_frame
WHERE p.agent_id IS NOT NULL AND p.target_id IS NOT NULL
