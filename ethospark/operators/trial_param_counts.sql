-- Completed trials per study, parameter and value text.
SELECT study, param, value, count(*) AS n_trials
FROM (SELECT study, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value
      FROM tuning_trials WHERE state = 'COMPLETE')
GROUP BY ALL
