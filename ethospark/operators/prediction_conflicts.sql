-- Pairs of scored predictions of one directed pair with different actions and
-- overlapping ranges.
WITH allowed AS ({allow_list}),
kept AS (
    SELECT p.* FROM ({conform_intervals}) p
    WHERE p.agent_id IS NOT NULL AND p.target_id IS NOT NULL
      AND p.video_id IN (SELECT a.video_id FROM annotations a JOIN videos v ON a.video_id = v.video_id)
      AND EXISTS (SELECT 1 FROM allowed w WHERE w.video_id = p.video_id AND w.agent_id = p.agent_id
                  AND w.target_id = p.target_id AND w.action = p.action)
)
SELECT a.run_id, a.pred_id AS pred_id_a, b.pred_id AS pred_id_b, a.video_id, a.agent_id, a.target_id,
       a.action AS action_a, b.action AS action_b,
       greatest(a.start_frame, b.start_frame) AS overlap_start, least(a.stop_frame, b.stop_frame) AS overlap_stop
FROM kept a JOIN kept b
  ON a.run_id = b.run_id AND a.video_id = b.video_id AND a.agent_id = b.agent_id AND a.target_id = b.target_id
 AND a.action <> b.action AND a.pred_id < b.pred_id
 AND a.start_frame < b.stop_frame AND b.start_frame < a.stop_frame
