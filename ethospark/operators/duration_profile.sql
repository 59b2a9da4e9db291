-- Duration statistics and a five-bin histogram per source.
WITH d AS (SELECT source, stop_frame - start_frame AS d FROM ({interval_sources})),
s AS (
    SELECT source, count(*) AS n_rows, avg(d) AS mean, median(d) AS median, min(d) AS min, max(d) AS max
    FROM d GROUP BY source
),
b AS (
    SELECT d.source,
           CASE WHEN s.max = s.min THEN 0
                ELSE least(CAST(floor((d.d - s.min) / ((s.max - s.min) / 5.0)) AS INTEGER), 4) END AS bin
    FROM d JOIN s USING (source)
)
SELECT s.source, s.n_rows, s.mean, CAST(s.median AS DOUBLE) AS median, s.min, s.max,
       [count(*) FILTER (WHERE bin = 0), count(*) FILTER (WHERE bin = 1), count(*) FILTER (WHERE bin = 2),
        count(*) FILTER (WHERE bin = 3), count(*) FILTER (WHERE bin = 4)] AS bins,
       s.mean < 5 AS short_flag
FROM s JOIN b USING (source)
GROUP BY s.source, s.n_rows, s.mean, s.median, s.min, s.max
