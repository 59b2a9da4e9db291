-- Allowed (video_id, agent_id, target_id, action) of every video: entries of a
-- strict JSON string array, each "agent,target,action" with optional 'mouse'
-- prefixes and 'self' as a target meaning the agent.
SELECT DISTINCT
    video_id,
    TRY_CAST(regexp_extract(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$', 1) AS INTEGER) AS agent_id,
    CASE WHEN regexp_extract(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$', 3) = 'self'
         THEN TRY_CAST(regexp_extract(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$', 1) AS INTEGER)
         ELSE TRY_CAST(regexp_extract(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$', 2) AS INTEGER) END AS target_id,
    regexp_extract(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$', 4) AS action
FROM (
    SELECT video_id, unnest(CAST(behaviors_labeled AS JSON)::VARCHAR[]) AS entry
    FROM videos
    WHERE CASE WHEN behaviors_labeled IS NOT NULL AND json_valid(behaviors_labeled)
               THEN json_type(CAST(behaviors_labeled AS JSON)) = 'ARRAY'
                    AND list_bool_and(list_transform(
                          json_extract(behaviors_labeled, '$[*]'), lambda x: json_type(x) = 'VARCHAR'))
                    IS NOT FALSE
               ELSE false END
)
WHERE regexp_matches(entry, '^\s*(?:mouse)?([0-9]+)\s*,\s*(?:(?:mouse)?([0-9]+)|(self))\s*,\s*([^,]*?)\s*$')
