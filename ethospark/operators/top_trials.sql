-- Five best completed trials per study by combined score.
SELECT study, CAST(rank AS INTEGER) AS rank, trial_id, number, combined_score FROM (
    SELECT study, trial_id, number, user_attrs.combined_score AS combined_score,
           row_number() OVER (PARTITION BY study ORDER BY user_attrs.combined_score DESC, number, trial_id) AS rank
    FROM tuning_trials WHERE state = 'COMPLETE' AND user_attrs.combined_score IS NOT NULL
) WHERE rank <= 5
