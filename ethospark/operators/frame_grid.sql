-- Every frame of each complete 30-frame window of a video, for every animal pair.
WITH w AS (
    SELECT video_id, unnest(range(0, CAST(floor(floor(frames_per_second * video_duration_sec) / 30) AS BIGINT))) AS w
    FROM videos WHERE frames_per_second IS NOT NULL AND video_duration_sec IS NOT NULL
)
SELECT p.video_id, p.agent_id, p.target_id, w.w * 30 + f AS frame, w.w * 30 AS window_start, w.w * 30 + 30 AS window_stop
FROM ({animal_pairs}) p JOIN w ON p.video_id = w.video_id, range(0, 30) r(f)
