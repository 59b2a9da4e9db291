-- Validation accuracy plus 20 x share of classes predicted, per model.
WITH v AS (
    SELECT model, label, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM frame_scores
    WHERE split = 'validation' AND label IS NOT NULL AND logits IS NOT NULL
      AND list_bool_and(list_transform(logits, lambda x: x IS NOT NULL AND NOT isnan(x)))
)
SELECT model, count(*) AS n_rows, 100.0 * avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(DISTINCT pred) / 8.0 AS diversity,
       100.0 * avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) + 20 * count(DISTINCT pred) / 8.0 AS objective
FROM v GROUP BY model
