-- Videos with labels, tracking, or both.
WITH a AS (SELECT DISTINCT video_id FROM annotations), t AS (SELECT DISTINCT video_id FROM tracking)
SELECT coalesce(a.video_id, t.video_id) AS video_id, a.video_id IS NOT NULL AS has_labels,
       t.video_id IS NOT NULL AS has_tracking,
       CASE WHEN a.video_id IS NOT NULL AND t.video_id IS NOT NULL THEN 'both'
            WHEN a.video_id IS NOT NULL THEN 'labels_only' ELSE 'tracking_only' END AS status
FROM a FULL OUTER JOIN t ON a.video_id = t.video_id
