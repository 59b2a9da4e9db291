-- One label row per frame of each allowed interval, stop inclusive.
SELECT video_id, frame, agent_id, target_id, action AS behavior, start_frame AS interval_start,
       stop_frame AS interval_stop,
       (frame - start_frame) / greatest(1, stop_frame - start_frame) AS frame_position
FROM (
    SELECT f.*, unnest(range(f.start_frame, f.stop_frame + 1)) AS frame
    FROM ({filter_labeled}) f WHERE f.start_frame <= f.stop_frame
)
