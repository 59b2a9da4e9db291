-- Violation counts of the scoring inputs.
WITH ok AS (SELECT DISTINCT video_id FROM ({allow_list})),
parsed AS (
    SELECT video_id,
           CASE WHEN behaviors_labeled IS NOT NULL AND json_valid(behaviors_labeled)
                THEN json_type(CAST(behaviors_labeled AS JSON)) = 'ARRAY'
                     AND list_bool_and(list_transform(json_extract(behaviors_labeled, '$[*]'),
                                                      lambda x: json_type(x) = 'VARCHAR')) IS NOT FALSE
                ELSE false END AS good
    FROM videos
),
rows AS (
    SELECT 'annotations' AS table_name, 'empty' AS "check",
           CASE WHEN (SELECT count(*) FROM annotations) = 0 THEN 1 ELSE 0 END AS violations
    UNION ALL SELECT 'predictions', 'empty', CASE WHEN (SELECT count(*) FROM predictions) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'annotations', 'start_after_stop', (SELECT count(*) FROM annotations WHERE start_frame > stop_frame)
    UNION ALL SELECT 'predictions', 'start_after_stop', (SELECT count(*) FROM predictions WHERE start_frame > stop_frame)
    UNION ALL SELECT 'videos', 'bad_allow_list',
        (SELECT count(*) FROM parsed WHERE NOT coalesce(good, false)
           AND video_id IN (SELECT video_id FROM annotations))
    UNION ALL SELECT 'annotations', 'no_metadata',
        (SELECT count(*) FROM annotations WHERE video_id NOT IN (SELECT video_id FROM videos))
)
SELECT table_name, "check", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rows
