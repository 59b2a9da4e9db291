-- Most common value of each parameter among each study's three best trials;
-- ties go to the value of the best-ranked trial.
WITH best AS (
    SELECT study, trial_id, params,
           row_number() OVER (PARTITION BY study ORDER BY user_attrs.combined_score DESC, number, trial_id) AS rank
    FROM tuning_trials WHERE state = 'COMPLETE' AND user_attrs.combined_score IS NOT NULL
),
kv AS (
    SELECT study, rank, unnest(map_keys(params)) AS param, unnest(map_values(params)) AS value
    FROM best WHERE rank <= 3
),
votes AS (SELECT study, param, value, count(*) AS votes, min(rank) AS best_rank FROM kv GROUP BY ALL)
SELECT study, param, value, votes FROM (
    SELECT *, row_number() OVER (PARTITION BY study, param ORDER BY votes DESC, best_rank) AS r FROM votes
) WHERE r = 1
