-- Distinct animal-id texts of predictions and legacy labels with their numbers.
WITH c AS (
    SELECT agent_id AS raw_id FROM predictions UNION ALL SELECT target_id FROM predictions
    UNION ALL SELECT agent FROM legacy_frame_labels UNION ALL SELECT target FROM legacy_frame_labels
)
SELECT raw_id, TRY_CAST(NULLIF(regexp_extract(raw_id, '^\s*(?i:mouse)?([0-9]+)\s*$', 1), '') AS INTEGER) AS mouse_id,
       count(*) AS n_rows
FROM c WHERE raw_id IS NOT NULL GROUP BY raw_id
