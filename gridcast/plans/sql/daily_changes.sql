-- Day-to-day changes of the daily mean price per series, with the dates of the largest rise and fall.
WITH daily AS (
    SELECT series_id, CAST(ts AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date, avg(price_eur_per_mwh) AS m
    FROM market_panel WHERE isfinite(price_eur_per_mwh) GROUP BY ALL
), ch AS (
    SELECT c.series_id, c.local_date, c.m - p.m AS change
    FROM daily c JOIN daily p ON c.series_id = p.series_id AND p.local_date = c.local_date - INTERVAL 1 DAY
)
SELECT series_id, count(*) AS n_changes, avg(change) AS mean_change,
       CASE WHEN count(*) >= 2 THEN stddev_samp(change) END AS std_change,
       max(change) AS max_rise, arg_min(local_date, (-change, local_date)) AS max_rise_date,
       min(change) AS max_fall, arg_min(local_date, (change, local_date)) AS max_fall_date
FROM ch
GROUP BY ALL
