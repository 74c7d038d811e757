-- Mean and count of present prices per local month number.
SELECT series_id, CAST(month(ts AT TIME ZONE 'Europe/Amsterdam') AS INTEGER) AS month,
       avg(price_eur_per_mwh) AS mean, count(*) AS n
FROM market_panel WHERE isfinite(price_eur_per_mwh)
GROUP BY ALL
