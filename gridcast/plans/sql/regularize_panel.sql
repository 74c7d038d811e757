-- Every series on its gap-free hourly grid; inserted hours NULL, NaN and infinities NULL.
WITH b AS (SELECT series_id, min(ts) AS lo, max(ts) AS hi FROM market_panel GROUP BY 1),
g AS (SELECT series_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b),
p AS (SELECT series_id, ts
  , max(CASE WHEN isfinite(wind) THEN wind END) AS wind
  , max(CASE WHEN isfinite(solar) THEN solar END) AS solar
  , max(CASE WHEN isfinite(consumption) THEN consumption END) AS consumption
  , max(CASE WHEN isfinite(coal) THEN coal END) AS coal
  , max(CASE WHEN isfinite(wind_forecast) THEN wind_forecast END) AS wind_forecast
  , max(CASE WHEN isfinite(solar_forecast) THEN solar_forecast END) AS solar_forecast
  , max(CASE WHEN isfinite(consumption_forecast) THEN consumption_forecast END) AS consumption_forecast
  , max(CASE WHEN isfinite(price_eur_per_mwh) THEN price_eur_per_mwh END) AS price_eur_per_mwh
  FROM market_panel GROUP BY ALL)
SELECT g.series_id, g.ts, wind, solar, consumption, coal, wind_forecast, solar_forecast, consumption_forecast, price_eur_per_mwh FROM g LEFT JOIN p USING (series_id, ts)
