-- Ordered pairs of different animals per video: tracked animals, else listed ids, else 1 and 2.
WITH tracked AS (
    SELECT DISTINCT video_id, mouse_id FROM tracking
    WHERE bodypart IN ('body_center', 'nose', 'neck', 'ear_left', 'ear_right', 'forepaw_left', 'forepaw_right',
                       'hindpaw_left', 'hindpaw_right', 'tail_base', 'tail_midpoint', 'tail_tip')
      AND video_id IN (SELECT video_id FROM videos)
),
t_pairs AS (
    SELECT a.video_id, a.mouse_id AS agent_id, b.mouse_id AS target_id, 'tracking' AS source
    FROM tracked a JOIN tracked b ON a.video_id = b.video_id AND a.mouse_id <> b.mouse_id
),
listed AS (
    SELECT video_id, 1 AS mouse_id FROM videos WHERE mouse1_id IS NOT NULL
    UNION ALL SELECT video_id, 2 FROM videos WHERE mouse2_id IS NOT NULL
    UNION ALL SELECT video_id, 3 FROM videos WHERE mouse3_id IS NOT NULL
    UNION ALL SELECT video_id, 4 FROM videos WHERE mouse4_id IS NOT NULL
),
m_pairs AS (
    SELECT a.video_id, a.mouse_id, b.mouse_id, 'metadata'
    FROM listed a JOIN listed b ON a.video_id = b.video_id AND a.mouse_id <> b.mouse_id
    WHERE a.video_id NOT IN (SELECT video_id FROM t_pairs)
),
d_pairs AS (
    SELECT video_id, a, b, 'default' FROM videos, (VALUES (1, 2), (2, 1)) p(a, b)
    WHERE video_id NOT IN (SELECT video_id FROM t_pairs) AND video_id NOT IN (SELECT video_id FROM m_pairs)
)
SELECT video_id, CAST(agent_id AS INTEGER) AS agent_id, CAST(target_id AS INTEGER) AS target_id, source FROM t_pairs
UNION ALL SELECT * FROM m_pairs
UNION ALL SELECT * FROM d_pairs
