-- Predicted intervals with animal ids read from 'mouseN' or 'N' text.
SELECT pred_id, run_id, video_id,
    TRY_CAST(NULLIF(regexp_extract(agent_id, '^\s*(?i:mouse)?([0-9]+)\s*$', 1), '') AS INTEGER) AS agent_id,
    TRY_CAST(NULLIF(regexp_extract(target_id, '^\s*(?i:mouse)?([0-9]+)\s*$', 1), '') AS INTEGER) AS target_id,
    action, start_frame, stop_frame
FROM predictions
