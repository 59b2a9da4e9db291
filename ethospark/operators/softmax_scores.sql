-- Softmax probabilities at T = 1 of every frame-score row with valid logits.
WITH v AS (
    SELECT *, list_transform(logits, lambda l: CAST(l AS DOUBLE)) AS l FROM frame_scores
    WHERE logits IS NOT NULL AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
e AS (SELECT *, list_transform(l, lambda x: exp(x - list_max(l))) AS ex FROM v),
p AS (SELECT *, list_transform(ex, lambda x: x / list_sum(ex)) AS probs FROM e)
SELECT score_id, model, video_id, video_frame, agent_id, target_id, probs, list_max(probs) AS confidence,
       CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted
FROM p
