-- Daily means of the present values of each measure per local calendar day, for every day from a series' first to last local date.
WITH rows AS (
    SELECT series_id, CAST(ts AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS local_date,
           CASE WHEN isfinite(wind) THEN wind END AS wind, CASE WHEN isfinite(solar) THEN solar END AS solar,
           CASE WHEN isfinite(consumption) THEN consumption END AS consumption, CASE WHEN isfinite(coal) THEN coal END AS coal,
           CASE WHEN isfinite(wind_forecast) THEN wind_forecast END AS wind_forecast,
           CASE WHEN isfinite(solar_forecast) THEN solar_forecast END AS solar_forecast,
           CASE WHEN isfinite(consumption_forecast) THEN consumption_forecast END AS consumption_forecast,
           CASE WHEN isfinite(price_eur_per_mwh) THEN price_eur_per_mwh END AS price_eur_per_mwh
    FROM market_panel
), days AS (
    SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS local_date
    FROM (SELECT series_id, min(local_date) AS lo, max(local_date) AS hi FROM rows GROUP BY ALL)
)
SELECT d.series_id, d.local_date, count(r.series_id) AS n_hours,
       avg(r.wind) AS wind, avg(r.solar) AS solar, avg(r.consumption) AS consumption, avg(r.coal) AS coal,
       avg(r.wind_forecast) AS wind_forecast, avg(r.solar_forecast) AS solar_forecast,
       avg(r.consumption_forecast) AS consumption_forecast, avg(r.price_eur_per_mwh) AS price_eur_per_mwh
FROM days d LEFT JOIN rows r USING (series_id, local_date)
GROUP BY ALL
