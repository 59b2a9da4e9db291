-- Per feature slot over all training vectors: mean, population spread, range, zeros.
WITH v AS (
    SELECT unnest(range(26)) AS slot, unnest(features) AS v FROM ({build_training_features})
)
SELECT CAST(slot AS INTEGER) AS slot, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min, max(v) AS max,
       count(*) FILTER (WHERE v = 0) AS n_zero, max(v) = min(v) AS constant
FROM v GROUP BY slot
