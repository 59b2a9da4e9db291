-- Expected calibration error over 15 confidence bins, per model.
WITH v AS (
    SELECT * FROM ({softmax_scores}) s JOIN (SELECT score_id, label, split FROM frame_scores) f USING (score_id)
    WHERE split = 'validation' AND label IS NOT NULL
),
b AS (
    SELECT model, greatest(CAST(ceil(confidence * 15) AS INTEGER), 1) AS bin, count(*) AS n,
           avg(confidence) AS c, avg(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS a,
           sum(CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END) AS k
    FROM v GROUP BY model, bin
)
SELECT model, sum(n) AS n_rows, sum(n * abs(c - a)) / sum(n) AS ece, sum(k) / sum(n) AS accuracy
FROM b GROUP BY model
