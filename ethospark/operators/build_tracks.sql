-- Every animal of a video at every frame where any animal has a centre; each
-- coordinate filled forward, then backward, then with 0.
WITH c AS ({body_center}),
grid AS (
    SELECT f.video_id, a.mouse_id, f.frame
    FROM (SELECT DISTINCT video_id, frame FROM c) f JOIN (SELECT DISTINCT video_id, mouse_id FROM c) a
      ON f.video_id = a.video_id
),
j AS (
    SELECT g.video_id, g.mouse_id, g.frame, c.x, c.y, c.frame IS NOT NULL AS observed
    FROM grid g LEFT JOIN c ON g.video_id = c.video_id AND g.mouse_id = c.mouse_id AND g.frame = c.frame
)
SELECT video_id, mouse_id, frame,
       coalesce(x, last_value(x IGNORE NULLS) OVER fwd, first_value(x IGNORE NULLS) OVER bwd, 0.0) AS x,
       coalesce(y, last_value(y IGNORE NULLS) OVER fwd, first_value(y IGNORE NULLS) OVER bwd, 0.0) AS y,
       observed
FROM j
WINDOW fwd AS (PARTITION BY video_id, mouse_id ORDER BY frame ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bwd AS (PARTITION BY video_id, mouse_id ORDER BY frame ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
