-- Pose rows with exact part names, NaN as NULL, and their input position
-- (the row number of a scan of one file, in file order).
SELECT video_id, video_frame AS frame, mouse_id, bodypart,
       CASE WHEN isnan(x) THEN NULL ELSE x END AS x, CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
       ord
FROM (SELECT *, CAST(row_number() OVER () - 1 AS BIGINT) AS ord FROM tracking)
WHERE bodypart IN ('body_center', 'nose', 'neck', 'ear_left', 'ear_right', 'forepaw_left', 'forepaw_right',
                   'hindpaw_left', 'hindpaw_right', 'tail_base', 'tail_midpoint', 'tail_tip')
