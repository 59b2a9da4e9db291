-- Element-wise maximum of the models' probabilities per frame and pair.
SELECT video_id, video_frame, agent_id, target_id,
       [max(probs[1]), max(probs[2]), max(probs[3]), max(probs[4]),
        max(probs[5]), max(probs[6]), max(probs[7]), max(probs[8])] AS probs,
       count(*) AS n_rows
FROM ({softmax_scores}) GROUP BY video_id, video_frame, agent_id, target_id
