-- Rows, distinct actions and pairs, and rows per action of truth and each run.
WITH s AS ({interval_sources}),
per_action AS (SELECT source, action, count(*) AS n FROM s GROUP BY source, action),
a AS (
    SELECT source, count(action) AS n_actions, list_sort(list(action) FILTER (WHERE action IS NOT NULL)) AS actions,
           map_from_entries(list({'k': action, 'v': n}) FILTER (WHERE action IS NOT NULL)) AS action_counts
    FROM per_action GROUP BY source
),
z AS (
    SELECT source, count(*) AS n_rows, count(DISTINCT (video_id, agent_id, target_id)) AS n_pairs FROM s GROUP BY source
)
SELECT z.source, z.n_rows, a.n_actions, z.n_pairs, a.actions, a.action_counts FROM z JOIN a USING (source)
