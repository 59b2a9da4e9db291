-- Per-video profile of all pose rows; NaN counts as NULL.
WITH t AS (
    SELECT video_id, video_frame, mouse_id, bodypart,
           CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
           CASE WHEN isnan(y) THEN NULL ELSE y END AS y
    FROM tracking
)
SELECT video_id, count(*) AS n_rows, min(video_frame) AS min_frame, max(video_frame) AS max_frame,
       count(*) FILTER (WHERE x IS NULL) AS null_x, count(*) FILTER (WHERE y IS NULL) AS null_y,
       min(x) AS x_min, max(x) AS x_max, avg(x) AS x_mean, min(y) AS y_min, max(y) AS y_max, avg(y) AS y_mean,
       count(*) FILTER (WHERE abs(x) > 10000 OR abs(y) > 10000) AS n_extreme,
       count(DISTINCT mouse_id) AS n_animals,
       count(*) FILTER (WHERE bodypart NOT IN ('body_center', 'nose', 'neck', 'ear_left', 'ear_right',
           'forepaw_left', 'forepaw_right', 'hindpaw_left', 'hindpaw_right', 'tail_base', 'tail_midpoint',
           'tail_tip')) AS n_bad_parts
FROM t GROUP BY video_id
