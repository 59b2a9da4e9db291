-- Confidence statistics of each model at threshold 0.05.
SELECT model, count(*) AS n_rows, min(confidence) AS min_conf, max(confidence) AS max_conf,
       avg(confidence) AS mean_conf, count(*) FILTER (WHERE confidence >= 0.05) AS n_kept
FROM ({softmax_scores}) GROUP BY model
