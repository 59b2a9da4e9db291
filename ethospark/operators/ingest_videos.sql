-- Typed video metadata with the behaviour list parsed as a strict JSON string array.
WITH v AS (
    SELECT *,
           CASE WHEN behaviors_labeled IS NOT NULL AND json_valid(behaviors_labeled)
                THEN json_type(CAST(behaviors_labeled AS JSON)) = 'ARRAY'
                     AND list_bool_and(list_transform(json_extract(behaviors_labeled, '$[*]'),
                                                      lambda x: json_type(x) = 'VARCHAR')) IS NOT FALSE
                ELSE false END AS ok
    FROM videos
)
SELECT video_id, lab_id, frames_per_second, video_duration_sec,
       CAST(floor(frames_per_second * video_duration_sec) AS BIGINT) AS total_frames,
       CASE WHEN ok THEN CAST(behaviors_labeled AS JSON)::VARCHAR[] END AS behaviors,
       ok AS labels_valid,
       CAST((mouse1_id IS NOT NULL)::INT + (mouse2_id IS NOT NULL)::INT + (mouse3_id IS NOT NULL)::INT
            + (mouse4_id IS NOT NULL)::INT AS INTEGER) AS n_mice,
       split
FROM v
