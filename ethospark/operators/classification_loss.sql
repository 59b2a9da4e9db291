-- Weighted focal loss (gamma 2, alpha 0.75) and weighted cross-entropy per model.
WITH train AS (
    SELECT model, label, count(*) AS n FROM frame_scores
    WHERE split = 'train' AND label IS NOT NULL GROUP BY model, label
),
tot AS (SELECT model, sum(n) AS total, count(*) AS k FROM train GROUP BY model),
w AS (SELECT t.model, t.label, tot.total / (tot.k * t.n) AS w FROM train t JOIN tot USING (model)),
v AS (
    SELECT f.model, f.label, list_transform(f.logits, lambda x: CAST(x AS DOUBLE)) AS l
    FROM frame_scores f
    WHERE f.split = 'validation' AND f.label IS NOT NULL AND f.logits IS NOT NULL
      AND list_bool_and(list_transform(f.logits, lambda x: x IS NOT NULL AND NOT isnan(x)))
),
nll AS (
    SELECT v.model, coalesce(w.w, 1.0) AS wy,
           list_max(l) + ln(list_sum(list_transform(l, lambda x: exp(x - list_max(l))))) - l[v.label + 1] AS nll
    FROM v LEFT JOIN w ON v.model = w.model AND v.label = w.label
)
SELECT model, count(*) AS n_rows,
       avg(pow(1 - exp(-(0.75 * wy * nll)), 2.0) * (0.75 * wy * nll)) AS focal_loss,
       sum(wy * nll) / sum(wy) AS weighted_ce
FROM nll GROUP BY model
