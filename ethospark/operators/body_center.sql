-- Centre point per video, animal and frame: first body_center, else first nose or neck, else first row.
SELECT video_id, mouse_id, frame, x, y, bodypart AS source_part FROM (
    SELECT *, row_number() OVER (
        PARTITION BY video_id, mouse_id, frame
        ORDER BY CASE WHEN bodypart = 'body_center' THEN 0 WHEN bodypart IN ('nose', 'neck') THEN 1 ELSE 2 END, ord
    ) AS r
    FROM ({ingest_tracking})
) WHERE r = 1
