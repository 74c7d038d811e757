-- Count and sample deviation of present prices per local date.
SELECT series_id, CAST(ts AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date,
       count(*) AS n, CASE WHEN count(*) >= 2 THEN stddev_samp(price_eur_per_mwh) END AS std
FROM market_panel WHERE isfinite(price_eur_per_mwh)
GROUP BY ALL
