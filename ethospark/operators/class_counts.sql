-- Label rows per vocabulary class (all eight), with total, classes present and largest count.
WITH labels AS ({build_frame_labels}),
vocab AS (
    SELECT i - 1 AS class_id, a AS action
    FROM (SELECT unnest(['approach', 'attack', 'avoid', 'chase', 'chaseattack', 'submit', 'rear', 'shepherd']) AS a,
                 unnest(range(1, 9)) AS i)
),
c AS (
    SELECT v.class_id, v.action, count(l.behavior) AS n
    FROM vocab v LEFT JOIN labels l ON l.behavior = v.action GROUP BY v.class_id, v.action
)
SELECT CAST(class_id AS INTEGER) AS class_id, action, CAST(n AS BIGINT) AS n,
       sum(n) OVER () AS n_total, sum(CASE WHEN n > 0 THEN 1 ELSE 0 END) OVER () AS k_present,
       max(n) OVER () AS n_max
FROM c
