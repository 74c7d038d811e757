-- Mean and count of present prices per local hour over each series' last 30 days.
WITH last AS (SELECT series_id, max(ts) AS last_ts FROM market_panel GROUP BY ALL)
SELECT p.series_id, CAST(hour(p.ts AT TIME ZONE 'Europe/Amsterdam') AS INTEGER) AS local_hour,
       avg(p.price_eur_per_mwh) AS mean, count(*) AS n
FROM market_panel p JOIN last USING (series_id)
WHERE p.ts >= last.last_ts - INTERVAL 30 DAY AND isfinite(p.price_eur_per_mwh)
GROUP BY ALL
