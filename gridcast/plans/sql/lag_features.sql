-- Price and driver values at fixed hour lags on the regular hourly grid.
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
  FROM market_panel GROUP BY ALL),
r AS (SELECT g.series_id, g.ts, wind, solar, consumption, coal, wind_forecast, solar_forecast, consumption_forecast, price_eur_per_mwh FROM g LEFT JOIN p USING (series_id, ts))
SELECT series_id, ts
  , lag(price_eur_per_mwh, 1) OVER w AS price_lag_1h
  , lag(price_eur_per_mwh, 2) OVER w AS price_lag_2h
  , lag(price_eur_per_mwh, 3) OVER w AS price_lag_3h
  , lag(price_eur_per_mwh, 24) OVER w AS price_lag_24h
  , lag(price_eur_per_mwh, 48) OVER w AS price_lag_48h
  , lag(price_eur_per_mwh, 72) OVER w AS price_lag_72h
  , lag(price_eur_per_mwh, 168) OVER w AS price_lag_168h
  , lag(wind, 1) OVER w AS wind_lag_1h
  , lag(wind, 2) OVER w AS wind_lag_2h
  , lag(wind, 3) OVER w AS wind_lag_3h
  , lag(wind, 6) OVER w AS wind_lag_6h
  , lag(wind, 12) OVER w AS wind_lag_12h
  , lag(wind, 24) OVER w AS wind_lag_24h
  , lag(wind, 48) OVER w AS wind_lag_48h
  , lag(wind, 168) OVER w AS wind_lag_168h
  , lag(solar, 1) OVER w AS solar_lag_1h
  , lag(solar, 2) OVER w AS solar_lag_2h
  , lag(solar, 3) OVER w AS solar_lag_3h
  , lag(solar, 6) OVER w AS solar_lag_6h
  , lag(solar, 12) OVER w AS solar_lag_12h
  , lag(solar, 24) OVER w AS solar_lag_24h
  , lag(solar, 48) OVER w AS solar_lag_48h
  , lag(solar, 168) OVER w AS solar_lag_168h
  , lag(consumption, 1) OVER w AS consumption_lag_1h
  , lag(consumption, 2) OVER w AS consumption_lag_2h
  , lag(consumption, 3) OVER w AS consumption_lag_3h
  , lag(consumption, 6) OVER w AS consumption_lag_6h
  , lag(consumption, 12) OVER w AS consumption_lag_12h
  , lag(consumption, 24) OVER w AS consumption_lag_24h
  , lag(consumption, 48) OVER w AS consumption_lag_48h
  , lag(consumption, 168) OVER w AS consumption_lag_168h
  , lag(coal, 1) OVER w AS coal_lag_1h
  , lag(coal, 2) OVER w AS coal_lag_2h
  , lag(coal, 3) OVER w AS coal_lag_3h
  , lag(coal, 6) OVER w AS coal_lag_6h
  , lag(coal, 12) OVER w AS coal_lag_12h
  , lag(coal, 24) OVER w AS coal_lag_24h
  , lag(coal, 48) OVER w AS coal_lag_48h
  , lag(coal, 168) OVER w AS coal_lag_168h
  , lag(wind_forecast, 1) OVER w AS wind_forecast_lag_1h
  , lag(wind_forecast, 2) OVER w AS wind_forecast_lag_2h
  , lag(wind_forecast, 3) OVER w AS wind_forecast_lag_3h
  , lag(wind_forecast, 6) OVER w AS wind_forecast_lag_6h
  , lag(wind_forecast, 12) OVER w AS wind_forecast_lag_12h
  , lag(wind_forecast, 24) OVER w AS wind_forecast_lag_24h
  , lag(wind_forecast, 48) OVER w AS wind_forecast_lag_48h
  , lag(wind_forecast, 168) OVER w AS wind_forecast_lag_168h
  , lag(solar_forecast, 1) OVER w AS solar_forecast_lag_1h
  , lag(solar_forecast, 2) OVER w AS solar_forecast_lag_2h
  , lag(solar_forecast, 3) OVER w AS solar_forecast_lag_3h
  , lag(solar_forecast, 6) OVER w AS solar_forecast_lag_6h
  , lag(solar_forecast, 12) OVER w AS solar_forecast_lag_12h
  , lag(solar_forecast, 24) OVER w AS solar_forecast_lag_24h
  , lag(solar_forecast, 48) OVER w AS solar_forecast_lag_48h
  , lag(solar_forecast, 168) OVER w AS solar_forecast_lag_168h
  , lag(consumption_forecast, 1) OVER w AS consumption_forecast_lag_1h
  , lag(consumption_forecast, 2) OVER w AS consumption_forecast_lag_2h
  , lag(consumption_forecast, 3) OVER w AS consumption_forecast_lag_3h
  , lag(consumption_forecast, 6) OVER w AS consumption_forecast_lag_6h
  , lag(consumption_forecast, 12) OVER w AS consumption_forecast_lag_12h
  , lag(consumption_forecast, 24) OVER w AS consumption_forecast_lag_24h
  , lag(consumption_forecast, 48) OVER w AS consumption_forecast_lag_48h
  , lag(consumption_forecast, 168) OVER w AS consumption_forecast_lag_168h
FROM r WINDOW w AS (PARTITION BY series_id ORDER BY ts)
