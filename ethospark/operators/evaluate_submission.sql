-- Overall frame F1 per run followed by every slice row.
SELECT run_id, 'overall' AS level, 'all' AS slice_key, score FROM ({frame_fbeta})
UNION ALL
SELECT run_id, level, slice_key, score FROM ({frame_fbeta_by})
