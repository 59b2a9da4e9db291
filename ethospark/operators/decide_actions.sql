-- Most probable class of each ensembled frame, kept at probability >= 0.05.
SELECT video_id, video_frame, agent_id, target_id, class_id,
       ['approach', 'attack', 'avoid', 'chase', 'chaseattack', 'submit', 'rear', 'shepherd'][class_id + 1] AS action,
       confidence
FROM (
    SELECT *, CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS class_id, list_max(probs) AS confidence
    FROM ({ensemble_scores})
) WHERE confidence >= 0.05
