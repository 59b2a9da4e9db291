-- Valid legacy frame-label rows in the standard shape: numeric video and frame
-- (frame rounded down), ids read from 'mouseN' or 'N' text, behaviour as written.
SELECT source_file, CAST(trim(video) AS BIGINT) AS video_id,
       CAST(floor(TRY_CAST(Frame AS DOUBLE)) AS BIGINT) AS frame,
       TRY_CAST(NULLIF(regexp_extract(agent, '^\s*(?i:mouse)?([0-9]+)\s*$', 1), '') AS INTEGER) AS agent_id,
       TRY_CAST(NULLIF(regexp_extract(target, '^\s*(?i:mouse)?([0-9]+)\s*$', 1), '') AS INTEGER) AS target_id,
       Behaviour AS behavior
FROM legacy_frame_labels
WHERE regexp_matches(trim(video), '^[0-9]+$')
  AND TRY_CAST(Frame AS DOUBLE) IS NOT NULL AND isfinite(TRY_CAST(Frame AS DOUBLE))
