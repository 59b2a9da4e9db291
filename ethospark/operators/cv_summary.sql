-- Mean and population spread of each fold's best value per cross-validated study.
WITH f AS (
    SELECT study, fold, max(value) AS best FROM tuning_trials
    WHERE state = 'COMPLETE' AND fold IS NOT NULL AND value IS NOT NULL GROUP BY study, fold
)
SELECT study, count(*) AS n_folds, avg(best) AS mean_best, stddev_pop(best) AS std_best FROM f GROUP BY study
