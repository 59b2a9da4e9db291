-- Speed and acceleration statistics over track rows i-5..i+5 of each animal.
WITH w AS (
    SELECT video_id, mouse_id, frame, [lag(x, 5) OVER o, lag(x, 4) OVER o, lag(x, 3) OVER o, lag(x, 2) OVER o, lag(x, 1) OVER o, x, lead(x, 1) OVER o, lead(x, 2) OVER o, lead(x, 3) OVER o, lead(x, 4) OVER o, lead(x, 5) OVER o] AS xs, [lag(y, 5) OVER o, lag(y, 4) OVER o, lag(y, 3) OVER o, lag(y, 2) OVER o, lag(y, 1) OVER o, y, lead(y, 1) OVER o, lead(y, 2) OVER o, lead(y, 3) OVER o, lead(y, 4) OVER o, lead(y, 5) OVER o] AS ys
    FROM ({build_tracks})
    WINDOW o AS (PARTITION BY video_id, mouse_id ORDER BY frame)
),
s AS (
    SELECT *, list_transform(range(1, 11),
                             lambda i: sqrt((xs[i + 1] - xs[i]) * (xs[i + 1] - xs[i]) + (ys[i + 1] - ys[i]) * (ys[i + 1] - ys[i]))) AS sp
    FROM w
),
a AS (
    SELECT video_id, mouse_id, frame, list_filter(sp, lambda v: v IS NOT NULL) AS sv,
           list_filter(list_transform(range(1, 10), lambda i: sp[i + 1] - sp[i]), lambda v: v IS NOT NULL) AS av
    FROM s
)
SELECT video_id, mouse_id, frame,
       coalesce(list_avg(sv), 0.0) AS speed_mean,
       CASE WHEN len(sv) > 1 THEN list_aggregate(sv, 'stddev_samp') ELSE 0.0 END AS speed_std,
       coalesce(list_max(sv), 0.0) AS speed_max, coalesce(list_min(sv), 0.0) AS speed_min,
       coalesce(list_aggregate(sv, 'median'), 0.0) AS speed_median,
       coalesce(list_avg(av), 0.0) AS accel_mean,
       CASE WHEN len(av) > 1 THEN list_aggregate(av, 'stddev_samp') ELSE 0.0 END AS accel_std,
       coalesce(list_max(av), 0.0) AS accel_max, coalesce(list_min(av), 0.0) AS accel_min,
       coalesce(list_aggregate(av, 'median'), 0.0) AS accel_median
FROM a
