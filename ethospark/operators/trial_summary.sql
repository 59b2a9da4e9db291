-- Completed-trial statistics per study.
WITH t AS (
    SELECT study, value, user_attrs.val_acc AS acc, user_attrs.diversity_score AS div
    FROM tuning_trials WHERE state = 'COMPLETE'
),
b AS (SELECT study, acc, div FROM t WHERE acc IS NOT NULL AND div IS NOT NULL),
c AS (
    SELECT study, count(*) AS n, covar_samp(acc, div) AS cov, stddev_samp(acc) AS sa, stddev_samp(div) AS sd
    FROM b GROUP BY study
)
SELECT t.study, count(*) AS n_trials, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(div) AS min_diversity, max(div) AS max_diversity,
       any_value(CASE WHEN c.n >= 2 AND c.sa > 0 AND c.sd > 0 THEN c.cov / (c.sa * c.sd) END) AS corr
FROM t LEFT JOIN c USING (study) GROUP BY t.study
