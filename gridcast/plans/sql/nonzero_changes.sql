-- Summary of the non-zero changes of coal output from one hour to the next, per series.
WITH present AS (SELECT series_id, ts, coal FROM market_panel WHERE coal IS NOT NULL AND NOT isnan(coal)),
d AS (
    SELECT c.series_id, c.coal - p.coal AS d
    FROM present c JOIN present p ON c.series_id = p.series_id AND p.ts = c.ts - INTERVAL 1 HOUR
)
SELECT series_id, count(*) AS n, avg(d) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(d) END AS std,
       min(d) AS min, max(d) AS max, count(*) FILTER (WHERE d > 0) AS n_rise, count(*) FILTER (WHERE d < 0) AS n_fall
FROM d WHERE d <> 0
GROUP BY ALL
