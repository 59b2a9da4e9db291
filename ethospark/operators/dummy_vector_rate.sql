-- Count of all-zero or untracked candidate feature vectors.
WITH f AS ({frame_features})
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda v: abs(v) <= 1e-6))) AS n_dummy,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda v: abs(v) <= 1e-6))) / count(*)
            ELSE 0.0 END AS dummy_share,
       count(*) FILTER (WHERE NOT has_tracking) AS n_no_tracking
FROM f
